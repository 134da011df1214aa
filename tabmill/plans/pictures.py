"""Digit image preprocessing and inference with a pretrained network."""

import operator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tabmill.functions import arrays, matrices
from tabmill.learners.convolution import StoredNetwork
from tabmill.operators import images
from tabmill.operators.profiling import position_statistics
from tabmill.plans.inputs import NUM_DIGIT_CLASSES, SEED, read_digit_images
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tabmill.streaming.digit_confusion import DigitConfusionSink
from tabmill.streaming.runner import replay_as_stream


def pixel_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and spread at each pixel position. Truncated images contribute only the pixels they contain."""
    return position_statistics(read_digit_images(spark, data_dir), "pixels")


def image_matrix_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each complete image's middle row and column, trace, central block and two edited copies of that block."""
    middle = images.IMAGE_SIZE // 2
    centre = range(12, 17)
    indices = range(5)
    filled_block = matrices.fill_block(
        matrices.fill_block("block", indices[-1:], indices, 1), indices, indices[:1], 5
    )
    return (
        read_digit_images(spark, data_dir)
        .filter(images.has_all_pixels())
        .withColumn(
            "matrix", matrices.reshape("pixels", images.IMAGE_SIZE, images.IMAGE_SIZE)
        )
        .withColumn("block", matrices.block("matrix", centre, centre))
        .select(
            "image_id",
            matrices.row("matrix", middle).alias("middle_row"),
            matrices.column("matrix", middle).alias("middle_column"),
            matrices.trace("matrix", "long").alias("trace"),
            "block",
            filled_block.alias("stamped"),
            matrices.combine_elementwise(
                "block", matrices.identity(len(indices)), operator.mul
            ).alias("diagonal_only"),
        )
    )


def image_tensor_prepare(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write complete images as three-channel tensors with one-hot labels, and quarantine incomplete images.

    Pixels are scaled by the maximum pixel value across all complete images.
    """
    store = Outputs(spark, out_dir)
    images_df = read_digit_images(spark, data_dir)
    store.write("quarantine", images_df.filter(~images.has_all_pixels()))
    valid_df = images_df.filter(images.has_all_pixels())
    max_pixel = images.get_max_pixel_value(valid_df)
    tensors_df = images.with_tensor(valid_df, max_pixel, channels=3).select(
        "image_id",
        lit(max_pixel).alias("max_pixel"),
        "tensor",
        arrays.one_hot("digit", NUM_DIGIT_CLASSES).alias("label_flags"),
    )
    return store.write("tensors", tensors_df)


def image_augment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    seed: int = SEED,
    epoch: int = 0,
) -> DataFrame:
    """Write one epoch of randomly rotated, zoomed and shifted images. Deterministic for a given seed and epoch."""
    valid_df = read_digit_images(spark, data_dir).filter(images.has_all_pixels())
    columns = ("image_id", "digit", *images.AUGMENTATION_RANGES, "pixels")
    return Outputs(spark, out_dir).write(
        "pictures", images.augment(valid_df, "image_id", seed, epoch).select(*columns)
    )


def image_conv_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pooled feature map of each pretrained convolution filter for every complete image."""
    network = StoredNetwork.load(read_table(spark, data_dir, "digit_model"))
    return network.feature_maps(read_digit_images(spark, data_dir), "image_id")


def digit_batch_predict(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run batch inference with the pretrained network and write each image's predicted digit and confidence."""
    network = StoredNetwork.load(read_table(spark, data_dir, "digit_model"))
    scored_df = network.transform(read_digit_images(spark, data_dir))
    return Outputs(spark, out_dir).write(
        "predictions", scored_df.select("image_id", "predicted", "confidence")
    )


def stream_digit_confusion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the images as a stream, restarting midway, and write predictions and a confusion matrix."""
    store = Outputs(spark, out_dir)
    sink = DigitConfusionSink(
        store, StoredNetwork.load(read_table(spark, data_dir, "digit_model"))
    )
    images_df = read_table(spark, data_dir, "digit_images").select(
        "image_id", "digit", "pixels"
    )
    replay_as_stream(images_df, "image_id", store, sink.consume)
    return sink.read()
