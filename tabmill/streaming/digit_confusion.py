"""Streaming inference and confusion matrix for digit images."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, lit

from tabmill.learners.convolution import StoredNetwork
from tabmill.sources.stores import Outputs
from tabmill.streaming.runner import process_available
from tabmill.streaming.totals import RunningTotals

UNLABELLED = -1


class DigitConfusionSink:
    """Logs each image exactly once to ``predictions`` or ``quarantine`` and updates the ``confusion`` table.

    Image ids must be unique. This keeps the stream stateless: replayed micro-batches are detected by their batch tag.
    """

    def __init__(self, outputs: Outputs, network: StoredNetwork):
        self.outputs, self.network = outputs, network
        schema = "digit int, predicted int, n_images long"
        self.totals = RunningTotals(
            outputs, "confusion", schema, ["digit", "predicted"]
        )

    def consume(self, images: DataFrame) -> None:
        """Process all images that have arrived on the stream since the last call."""
        scored = self.network.transform(images).withColumn(
            "n_pixels", array_size("pixels")
        )
        predictions = scored.select(
            "image_id", "digit", "n_pixels", "predicted", "confidence"
        )
        process_available(predictions, self.outputs.path("progress"), self._apply)

    def read(self) -> DataFrame:
        """Return the current image count for each pair of actual and predicted digit."""
        return self.totals.read()

    def _apply(self, batch_df: DataFrame, tag: str) -> None:
        is_scored = col("predicted").isNotNull()
        self.outputs.append(
            "quarantine",
            batch_df.filter(~is_scored).select("image_id", "n_pixels"),
            tag,
        )
        self.outputs.append(
            "predictions", batch_df.filter(is_scored).drop("n_pixels"), tag
        )
        self.totals.add(
            batch_df.filter(is_scored)
            .fillna({"digit": UNLABELLED})
            .withColumn("n_images", lit(1)),
            tag,
        )
