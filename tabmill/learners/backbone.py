"""Image embeddings from a pretrained residual network with frozen weights."""

import dataclasses
import math

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, get, lit, min_by, struct

from tabmill.arrow import to_lists, to_matrix
from tabmill.functions.columns import ColumnLike, col
from tabmill.operators.images import IMAGE_SIZE

KERNEL, COLOURS, LAYERS_PER_STAGE = 3, 3, 3
# Number of output channels per layer.
CHANNELS = (8, 8, 8, 16, 16, 16, 32, 32, 32)
_IMAGE_BATCH_SIZE = 64


@dataclasses.dataclass(frozen=True)
class Backbone:
    """A residual network with three padded convolution and ReLU layers per stage.

    The first layer of each stage downsamples with stride 2. A skip connection adds its output to that of the
    third convolution.
    """

    filters: list[np.ndarray]
    biases: list[np.ndarray]

    @classmethod
    def load(cls, weights_df: DataFrame) -> "Backbone":
        """Load the network from ``(unit_id, layer_no, unit_no, bias, weights)`` rows.

        Weights are flattened in (row, column, channel) order. Missing units and missing or null values default to 0.
        Only units and weights within the architecture's bounds are collected to the driver.
        """
        filters = [
            np.zeros((n_out, KERNEL**2 * n_in))
            for n_in, n_out in zip((COLOURS, *CHANNELS), CHANNELS)
        ]
        biases = [np.zeros(n_out) for n_out in CHANNELS]
        valid_df = weights_df.filter(
            F.col("unit_no").between(0, get(lit(list(CHANNELS)), "layer_no") - 1)
        )
        unit_params = struct("bias", F.slice("weights", 1, KERNEL**2 * max(CHANNELS)))
        rows = (
            valid_df.groupBy("layer_no", "unit_no")
            .agg(min_by(unit_params, "unit_id"))
            .collect()
        )
        for layer, unit_no, (bias, weights) in rows:
            unit_weights = [
                weight or 0.0 for weight in (weights or [])[: filters[layer].shape[1]]
            ]
            filters[layer][unit_no, : len(unit_weights)], biases[layer][unit_no] = (
                unit_weights,
                bias or 0.0,
            )
        return cls(filters, biases)

    @staticmethod
    def width(pooled: bool) -> int:
        """Return the embedding dimension."""
        spatial_size = math.ceil(IMAGE_SIZE / 2 ** (len(CHANNELS) // LAYERS_PER_STAGE))
        return CHANNELS[-1] * (1 if pooled else spatial_size**2)

    def embedding(self, pixels: ColumnLike, pooled: bool = True) -> Column:
        """Return the final layer's activations for grayscale images.

        Images must be complete and scaled to [0, 1], and are replicated across all three input channels. The output
        is flattened in (row, column, channel) order or, if ``pooled``, reduced by global average pooling.
        """

        @arrow_udf("array<float>")
        def embed(flat_images: pa.Array) -> pa.Array:
            images = to_matrix(flat_images).reshape(-1, IMAGE_SIZE, IMAGE_SIZE, 1)
            batches = np.split(
                images, range(_IMAGE_BATCH_SIZE, len(images), _IMAGE_BATCH_SIZE)
            )
            outputs = np.concatenate(
                [self._maps(batch.repeat(COLOURS, axis=3)) for batch in batches],
                dtype=np.float32,
            )
            return to_lists(
                outputs.mean(axis=(1, 2))
                if pooled
                else outputs.reshape(len(outputs), -1)
            )

        return embed(col(pixels))

    def _maps(self, feature_maps: np.ndarray) -> np.ndarray:
        for first_layer in range(0, len(self.filters), LAYERS_PER_STAGE):
            downsampled = np.maximum(
                self._convolved(feature_maps, first_layer, stride=2), 0.0
            )
            hidden = np.maximum(self._convolved(downsampled, first_layer + 1), 0.0)
            feature_maps = np.maximum(
                self._convolved(hidden, first_layer + 2) + downsampled, 0.0
            )
        return feature_maps

    def _convolved(
        self, feature_maps: np.ndarray, layer: int, stride: int = 1
    ) -> np.ndarray:
        padded = np.pad(feature_maps, ((0, 0), (1, 1), (1, 1), (0, 0)))
        windows = sliding_window_view(padded, (KERNEL, KERNEL), axis=(1, 2))[
            :, ::stride, ::stride
        ]
        patches = windows.transpose(0, 1, 2, 4, 5, 3).reshape(
            -1, self.filters[layer].shape[1]
        )
        return (patches @ self.filters[layer].T + self.biases[layer]).reshape(
            *windows.shape[:3], -1
        )
