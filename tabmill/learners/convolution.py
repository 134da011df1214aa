"""Batch inference on images with a pretrained convolutional classifier."""

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, min_by, struct, when

from tabmill.arrow import to_lists, to_matrix, to_vector
from tabmill.learners.network import softmax
from tabmill.operators.images import IMAGE_SIZE, has_all_pixels

FILTERS, KERNEL, CLASSES = 32, 3, 10
POOLED_SIDE = (IMAGE_SIZE - KERNEL + 1) // 2
MAP_SIZE = POOLED_SIDE**2
MAX_PIXEL_VALUE = 255
_IMAGE_BATCH_SIZE = 16


def extract_patches(images: np.ndarray) -> np.ndarray:
    """Extract kernel-sized patches from flattened images.

    The output axes are (position in pooling block, image, pooling block, patch value). Input images are
    channels-last, while the values within a patch are channels-first.
    """
    num_images = len(images)
    windows = sliding_window_view(
        images.reshape(num_images, IMAGE_SIZE, IMAGE_SIZE, -1),
        (KERNEL, KERNEL),
        axis=(1, 2),
    )
    blocks = windows.reshape(num_images, POOLED_SIDE, 2, POOLED_SIDE, 2, -1)
    return blocks.transpose(2, 4, 0, 1, 3, 5).reshape(4, num_images, MAP_SIZE, -1)


@dataclasses.dataclass(frozen=True)
class StoredNetwork:
    """A pretrained CNN with an unpadded convolution, ReLU, 2x2 max pooling and a softmax layer."""

    units: list[int]
    filters: np.ndarray
    filter_biases: np.ndarray
    class_weights: np.ndarray
    class_biases: np.ndarray

    @classmethod
    def load(cls, weights_df: DataFrame) -> "StoredNetwork":
        """Load the network from ``(unit_id, layer, unit_no, bias, weights)`` rows.

        Missing units and missing or null weights default to 0. Only units and weights within the architecture's
        bounds are collected to the driver, which limits the model size.
        """
        shapes = {"conv": (FILTERS, KERNEL**2), "dense": (CLASSES, MAP_SIZE * FILTERS)}
        weights = {layer: np.zeros(shape) for layer, shape in shapes.items()}
        biases = {
            layer: np.zeros(num_units) for layer, (num_units, _) in shapes.items()
        }
        max_units = when(col("layer") == "conv", FILTERS).when(
            col("layer") == "dense", CLASSES
        )
        unit_params = struct(
            "bias", F.slice("weights", 1, MAP_SIZE * FILTERS).alias("weights")
        )
        rows = (
            weights_df.filter(col("unit_no").between(0, max_units - 1))
            .groupBy("layer", "unit_no")
            .agg(min_by(unit_params, "unit_id"))
            .collect()
        )
        for layer, unit_no, (bias, values) in rows:
            unit_weights = [value or 0.0 for value in values[: shapes[layer][1]]]
            weights[layer][unit_no, : len(unit_weights)], biases[layer][unit_no] = (
                unit_weights,
                bias,
            )
        conv_units = sorted(unit_no for layer, unit_no, _ in rows if layer == "conv")
        return cls(
            conv_units,
            weights["conv"],
            biases["conv"],
            weights["dense"],
            biases["dense"],
        )

    def feature_maps(self, images_df: DataFrame, key_col: str) -> DataFrame:
        """Return one pooled ``feature_map`` row per complete image and loaded filter (``unit_no``)."""

        def extract_feature_maps(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _IMAGE_BATCH_SIZE):
                    minibatch = batch.slice(start, _IMAGE_BATCH_SIZE)
                    pooled_maps = self._pooled(to_matrix(minibatch["pixels"]))[
                        :, :, self.units
                    ].transpose(0, 2, 1)
                    yield pa.record_batch(
                        {
                            key_col: np.repeat(
                                to_vector(minibatch[key_col]), len(self.units)
                            ),
                            "unit_no": np.tile(
                                np.array(self.units, np.int32), minibatch.num_rows
                            ),
                            "feature_map": to_lists(pooled_maps.reshape(-1, MAP_SIZE)),
                        }
                    )

        valid_df = images_df.filter(has_all_pixels()).select(key_col, "pixels")
        return valid_df.mapInArrow(
            extract_feature_maps,
            f"{key_col} long, unit_no int, feature_map array<double>",
        )

    def transform(self, images_df: DataFrame) -> DataFrame:
        """Add the ``predicted`` class and its ``confidence``, both null for incomplete images.

        Ties resolve to the lowest class index.
        """

        @arrow_udf("predicted int, confidence double")
        def classify(pixels: pa.Array) -> pa.Array:
            null_mask = to_vector(pixels.is_null())
            probabilities = np.zeros((len(pixels), CLASSES))
            if not null_mask.all():
                probabilities[~null_mask] = self._probabilities(
                    to_matrix(pixels.drop_null())
                )
            fields = [
                pa.array(probabilities.argmax(axis=1).astype(np.int32)),
                pa.array(probabilities.max(axis=1)),
            ]
            return pa.StructArray.from_arrays(
                fields, ["predicted", "confidence"], mask=pa.array(null_mask)
            )

        scored_df = images_df.withColumn(
            "_answer", classify(when(has_all_pixels(), col("pixels")))
        )
        return scored_df.select("*", "_answer.*").drop("_answer")

    def _pooled(self, images: np.ndarray) -> np.ndarray:
        conv_outputs = extract_patches(images / MAX_PIXEL_VALUE) @ self.filters.T
        return np.maximum(conv_outputs.max(axis=0) + self.filter_biases, 0.0)

    def _probabilities(self, images: np.ndarray) -> np.ndarray:
        # Use one matrix multiplication per image so that scores are bitwise identical regardless of batching.
        logits = [
            self._pooled(images[start : start + _IMAGE_BATCH_SIZE]).reshape(
                -1, 1, MAP_SIZE * FILTERS
            )
            @ self.class_weights.T
            for start in range(0, len(images), _IMAGE_BATCH_SIZE)
        ]
        return softmax(np.concatenate(logits)[:, 0] + self.class_biases)
