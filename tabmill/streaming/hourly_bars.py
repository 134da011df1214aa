"""Hourly price bars aggregated from an intraday stream with late and duplicate records."""

from pyspark.sql import DataFrame

from tabmill.functions.periods import clock_bucket
from tabmill.operators.bars import (
    BarTable,
    to_partial_bars,
    merge_partial_bars,
    finalize_bars,
)
from tabmill.sources.stores import Outputs
from tabmill.streaming.runner import process_available


class HourlyBarsSink:
    """Maintains the ``hourly_bars`` table. There is no watermark, so a late bar always updates its hour."""

    def __init__(self, outputs: Outputs):
        self.outputs = outputs
        self.table = BarTable(
            outputs.spark, outputs.path("hourly_bars"), "hour_ts", "timestamp_ntz"
        )

    def consume(self, bars: DataFrame) -> None:
        """Deduplicate and process all bars that have arrived on the stream since the last call."""
        process_available(
            bars.dropDuplicates(["bar_id"]), self.outputs.path("progress"), self._apply
        )

    def read(self) -> DataFrame:
        """Return the current bar for each symbol and hour."""
        return finalize_bars(self.table.read(), ["symbol", "hour_ts"])

    def _apply(self, batch_df: DataFrame, tag: str) -> None:
        hour = clock_bucket("bar_ts", "H").alias("hour_ts")
        self.table.add(
            merge_partial_bars(to_partial_bars(batch_df), ["symbol", hour]), tag
        )
