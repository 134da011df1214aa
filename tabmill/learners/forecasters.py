"""Training and forecasting on sliding windows without materializing them all.

Materializing 120-step windows duplicates every input 120 times. These functions shuffle, cache and transfer to Python
only the compact sequence chunks (``Windows.strands``), which each task expands into windows one batch at a time.
Each window must have a ``split`` and a ``target``.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_zip, arrow_udf, col, flatten, inline, size

from tabmill.arrow import to_vector
from tabmill.learners.ridge import Moments
from tabmill.learners.shards import (
    BundledShards,
    Shard,
    Shards,
    shard_count,
    sum_over_partitions,
)
from tabmill.operators.sequences import WindowInputs, Windows
from tabmill.scratch import materialize

_WINDOW_BATCH_SIZE = 2048
_SHARD_GRANULARITY = 1500


def compute_window_moments(windows: Windows, splits: Sequence[str]) -> list[Moments]:
    """Compute the moments of the flattened windows for each split in a single pass."""
    length = windows.length

    def compute_gram_matrices(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            inputs = WindowInputs(batch["inputs"], batch["index"], length)
            targets = to_vector(batch["target"].flatten())
            window_splits = to_vector(batch["split"].flatten())
            gram_matrices = np.zeros((len(splits), inputs.width + 2, inputs.width + 2))
            for gram, split in zip(gram_matrices, splits):
                for indices in _split_into_batches(
                    np.flatnonzero(window_splits == split)
                ):
                    augmented = np.column_stack(
                        [inputs[indices], np.ones(len(indices)), targets[indices]]
                    )
                    gram += augmented.T @ augmented
            yield list(gram_matrices)

    sums = sum_over_partitions(_select_training_columns(windows), compute_gram_matrices)
    return [Moments(gram) for gram in sums or np.zeros((len(splits), 2, 2))]


def build_window_shards(windows: Windows) -> Shards:
    """Shard the windows for a network ``Trainer``. Only the ``train`` split is used for training."""
    length = windows.length

    def to_shard(batch: pa.RecordBatch) -> Shard:
        return {
            "key": to_vector(batch["key"]),
            "features": WindowInputs(batch["inputs"], batch["index"], length),
            "label": to_vector(batch["target"].flatten()),
            "trains": to_vector(batch["split"].flatten()) == "train",
        }

    chunks_df = materialize(
        _select_training_columns(windows).withColumn(
            "inputs", col("inputs").cast("array<array<float>>")
        )
    )
    num_windows, num_values = chunks_df.agg(
        F.sum(size("index")), F.sum(size(flatten("inputs")))
    ).first()
    return BundledShards(
        chunks_df,
        shard_count(num_windows or 0, num_values or 0, _SHARD_GRANULARITY),
        to_shard,
    )


def linear_forecasts(windows: Windows, weights: np.ndarray) -> DataFrame:
    """Return one row per window with a linear model's ``forecast``. The last weight is the intercept."""
    length, coefs = windows.length, weights[:-1]

    @arrow_udf("array<double>")
    def forecast(chunks: pa.Array, indices: pa.Array) -> pa.Array:
        inputs = WindowInputs(chunks, indices, length)
        sums = [
            np.einsum("wi,i->w", inputs[rows], coefs)
            for rows in _split_into_batches(np.arange(len(inputs)))
        ]
        offsets = to_vector(indices.offsets)
        return pa.ListArray.from_arrays(
            offsets - offsets[0], np.concatenate(sums) + weights[-1]
        )

    scored_df = windows.strands.withColumn(
        "forecast", forecast("inputs", "starts.index")
    )
    exploded_df = scored_df.select(
        *windows.by, inline(arrays_zip("starts", "forecast"))
    )
    return exploded_df.select(*windows.by, "starts.*", "forecast").drop("index")


def _select_training_columns(windows: Windows) -> DataFrame:
    return windows.strands.select(
        "key", "inputs", "starts.index", "starts.split", "starts.target"
    )


def _split_into_batches(indices: np.ndarray) -> list[np.ndarray]:
    return np.split(
        indices, range(_WINDOW_BATCH_SIZE, len(indices), _WINDOW_BATCH_SIZE)
    )
