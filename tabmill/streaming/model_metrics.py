"""Confusion matrix counts and log loss from a stream of logged scores."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabmill.functions.logic import case_when, is_true
from tabmill.operators.joins import merge
from tabmill.operators.metrics import binary_row_log_loss, predicted_class
from tabmill.sources.stores import Outputs
from tabmill.streaming.runner import process_available
from tabmill.streaming.totals import RunningTotals

# Maps each confusion matrix cell to its (predicted, actual) classes.
_CONFUSION_CELLS = {
    "true_pos": (1, 1),
    "false_pos": (1, 0),
    "true_neg": (0, 0),
    "false_neg": (0, 1),
}
_TOTALS_SCHEMA = "model_name string, stage string, true_pos long, false_pos long, true_neg long, false_neg long, loss double"


class ModelMetricsSink:
    """Maintains the ``model_metrics`` table and routes failed scores and unknown passengers to ``quarantine``.

    ``outcomes`` is a static table of ``passenger_id`` and the 0/1 label ``survived``.
    """

    def __init__(self, outputs: Outputs, outcomes: DataFrame):
        self.outputs, self.outcomes = outputs, outcomes
        self.totals = RunningTotals(
            outputs, "model_metrics", _TOTALS_SCHEMA, ["model_name", "stage"]
        )

    def consume(self, scores: DataFrame) -> None:
        """Deduplicate and process all scores that have arrived on the stream since the last call."""
        process_available(
            scores.dropDuplicates(["score_id"]),
            self.outputs.path("progress"),
            self._apply,
        )

    def read(self) -> DataFrame:
        """Return the current metrics for each model and stage."""
        total_count = sum(map(col, _CONFUSION_CELLS))
        return self.totals.read().select(
            "model_name",
            "stage",
            *_CONFUSION_CELLS,
            ((col("true_pos") + col("true_neg")) / total_count).alias("accuracy"),
            (col("loss") / total_count).alias("log_loss"),
        )

    def _apply(self, batch_df: DataFrame, tag: str) -> None:
        joined_df = merge(
            batch_df, self.outcomes, ["passenger_id"], "left", nulls_match=False
        )
        reject_reason = case_when(
            [
                (~is_true(col("probability").between(0, 1)), "failed score"),
                (col("survived").isNull(), "unknown passenger"),
            ]
        )
        self.outputs.append(
            "quarantine",
            joined_df.withColumn("problem", reject_reason).filter(
                reject_reason.isNotNull()
            ),
            tag,
        )
        indicators = {
            name: (
                (predicted_class("probability") == predicted)
                & (col("survived") == actual)
            ).cast("long")
            for name, (predicted, actual) in _CONFUSION_CELLS.items()
        }
        valid_df = joined_df.filter(reject_reason.isNull()).withColumns(indicators)
        self.totals.add(
            valid_df.withColumn("loss", binary_row_log_loss("survived", "probability")),
            tag,
        )
