"""Operations on square greyscale images, each stored in row-major order in a ``pixels`` array."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_max,
    array_repeat,
    array_size,
    arrow_udf,
    col,
    flatten,
    lit,
    transform,
)

from tabmill.arrow import to_lists, to_matrix, to_vector
from tabmill.functions import matrices
from tabmill.functions.draws import uniform
from tabmill.functions.logic import is_true

IMAGE_SIZE = 28
NUM_PIXELS = IMAGE_SIZE * IMAGE_SIZE

# Bounds for each augmentation parameter: rotation in degrees, zoom as a factor and shift in pixels.
AUGMENTATION_RANGES = {
    "angle": (-10.0, 10.0),
    "zoom_x": (0.9, 1.1),
    "zoom_y": (0.9, 1.1),
    "shift_x": (-2.8, 2.8),
    "shift_y": (-2.8, 2.8),
}
_IMAGE_BATCH_SIZE = 64


def has_all_pixels() -> Column:
    """Check that an image has exactly ``NUM_PIXELS`` pixels and that none is null."""
    # When the search value is absent, array_contains returns null if and only if the array contains a null.
    has_no_nulls = array_contains(col("pixels").cast("array<long>"), 2**40).isNotNull()
    return is_true((array_size("pixels") == NUM_PIXELS) & has_no_nulls)


def get_max_pixel_value(pictures: DataFrame) -> int:
    """Return the maximum pixel value across all images, or 0 if there are no pixels."""
    return pictures.agg(F.max(array_max("pixels"))).first()[0] or 0


def scale_pixels(max_value: int, channels: int = 1) -> Column:
    """Return a flat array of pixels divided by ``max_value``, each repeated once per channel."""
    if channels == 1:
        return transform("pixels", lambda pixel: _scale_pixel(pixel, max_value))
    return flatten(_expand_channels(max_value, channels))


def with_tensor(pictures: DataFrame, max_value: int, channels: int) -> DataFrame:
    """Add a (height, width, channels) ``tensor`` of pixels divided by ``max_value``, with identical channels."""
    expanded_df = pictures.withColumn("_cells", _expand_channels(max_value, channels))
    return expanded_df.withColumn(
        "tensor", matrices.reshape("_cells", IMAGE_SIZE, IMAGE_SIZE)
    ).drop("_cells")


def sample_augmentation_params(key: str, seed: int, epoch: int) -> dict[str, Column]:
    """Sample each augmentation parameter uniformly. Results are deterministic per seed, epoch and image key."""
    return {
        name: uniform(f"{name}:{seed}:{epoch}", key, low=low, high=high)
        for name, (low, high) in AUGMENTATION_RANGES.items()
    }


def augment(pictures: DataFrame, key: str, seed: int, epoch: int) -> DataFrame:
    """Randomly rotate, zoom and shift images, adding the sampled parameters. Images must have no missing pixels."""

    @arrow_udf("array<float>")
    def distort_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for pixels, *params in batches:
            yield to_lists(
                distort(
                    to_matrix(pixels),
                    np.column_stack([to_vector(param) for param in params]),
                )
            )

    with_params_df = pictures.withColumns(sample_augmentation_params(key, seed, epoch))
    return with_params_df.withColumn(
        "pixels", distort_batches("pixels", *AUGMENTATION_RANGES)
    )


def distort_at_random(pictures: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Augment a training batch with newly sampled parameters."""
    lower_bounds, upper_bounds = zip(*AUGMENTATION_RANGES.values())
    return distort(
        pictures,
        rng.uniform(
            lower_bounds, upper_bounds, (len(pictures), len(AUGMENTATION_RANGES))
        ),
    )


def distort(pictures: np.ndarray, params: np.ndarray) -> np.ndarray:
    """Apply an affine transform to each flattened image, using bilinear interpolation and edge padding.

    ``params`` has one row per image, with columns in ``AUGMENTATION_RANGES`` order.
    """
    centre = (IMAGE_SIZE - 1) / 2
    rows, columns = np.divmod(np.arange(NUM_PIXELS), IMAGE_SIZE)
    result = np.empty(pictures.shape, np.float32)
    for start in range(0, len(pictures), _IMAGE_BATCH_SIZE):
        batch_slice = slice(start, start + _IMAGE_BATCH_SIZE)
        angle, zoom_x, zoom_y, shift_x, shift_y = params[batch_slice].T[:, :, None]
        cos = np.cos(np.radians(angle))
        sin = np.sin(np.radians(angle))
        u = zoom_x * (columns - centre) + shift_x
        v = zoom_y * (rows - centre) + shift_y
        x = np.clip(centre + u * cos - v * sin, 0, IMAGE_SIZE - 1)
        y = np.clip(centre + u * sin + v * cos, 0, IMAGE_SIZE - 1)
        left = np.minimum(x.astype(np.intp), IMAGE_SIZE - 2)
        top = np.minimum(y.astype(np.intp), IMAGE_SIZE - 2)
        dx, dy = x - left, y - top
        source = pictures[batch_slice].astype(np.float64).ravel()
        top_left = top * IMAGE_SIZE + left + NUM_PIXELS * np.arange(len(x))[:, None]
        upper = source[top_left] * (1 - dx) + source[top_left + 1] * dx
        lower = (
            source[top_left + IMAGE_SIZE] * (1 - dx)
            + source[top_left + IMAGE_SIZE + 1] * dx
        )
        result[batch_slice] = upper * (1 - dy) + lower * dy
    return result


def _expand_channels(max_value: int, channels: int) -> Column:
    return transform(
        "pixels", lambda pixel: array_repeat(_scale_pixel(pixel, max_value), channels)
    )


def _scale_pixel(pixel: Column, max_value: int) -> Column:
    return (pixel / max_value if max_value else lit(0)).cast("float")
