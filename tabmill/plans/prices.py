"""Resampling intraday price bars to longer periods."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabmill.functions.missing import is_finite
from tabmill.functions.periods import Holidays
from tabmill.operators import bars
from tabmill.operators.ordering import with_running_product
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tabmill.streaming.hourly_bars import HourlyBarsSink
from tabmill.streaming.runner import replay_as_stream

# Weekdays on which the exchange was closed.
EXCHANGE_HOLIDAYS = tuple(
    map(
        datetime.date.fromisoformat,
        ("2023-11-23", "2023-12-25", "2024-01-01", "2024-03-29"),
    )
)
LOAD_CUTOFFS = ("2024-01-15 12:00:00", "2024-03-15 12:00:00")


def daily_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one bar per symbol and day with a volume-weighted price, combining deduplicated bars from all feeds."""
    daily = bars.resample_daily(read_table(spark, data_dir, "intraday_bars"))
    return Outputs(spark, out_dir).write("daily_bars", daily)


def calendar_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample to weekly, semi-monthly, monthly, quarterly and annual bars, labelled by period start or end."""
    freqs = ("W", "SM", "SMS", "M", "MS", "Q", "QS", "A", "AS")
    return bars.resample_calendar(read_table(spark, data_dir, "intraday_bars"), freqs)


def business_bars(
    spark: SparkSession, data_dir: str, holidays: Holidays = EXCHANGE_HOLIDAYS
) -> DataFrame:
    """Resample by business day, month, quarter and year. Weekend and holiday bars roll into an adjacent period."""
    freqs = ("B", "C", "BM", "BMS", "CBM", "CBMS", "BQ", "BQS", "BA", "BAS")
    return bars.resample_calendar(
        read_table(spark, data_dir, "intraday_bars"), freqs, holidays
    )


def clock_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample by minute, hour and business hour. Overnight and weekend bars roll into the previous business hour."""
    return bars.resample_intraday(
        read_table(spark, data_dir, "intraday_bars"), ("T", "H", "BH")
    )


def daily_bars_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoffs: tuple[str, ...] = LOAD_CUTOFFS,
) -> DataFrame:
    """Load the daily table incrementally by arrival time, merging late-arriving bars into their trading dates.

    Completed loads are recorded with the table and skipped on rerun, so an interrupted job is safe to restart.
    """
    intraday = read_table(spark, data_dir, "intraday_bars")
    table = bars.BarTable(
        spark,
        Outputs(spark, out_dir).path("daily_bars"),
        "bar_date",
        "date",
        ["last_load"],
    )
    past_cutoffs = [
        col("received_at") >= lit(cutoff).cast("timestamp_ntz") for cutoff in cutoffs
    ]
    for load_id, (past_start, past_end) in enumerate(
        zip([lit(True), *past_cutoffs], [*past_cutoffs, lit(False)]), 1
    ):
        daily_partials = bars.aggregate_daily_partials(
            bars.deduplicate_bars(intraday.filter(past_start & ~past_end))
        )
        table.add(
            daily_partials.withColumn("last_load", lit(load_id)), f"load{load_id}"
        )
    return bars.finalize_bars(
        table.read(), ["symbol", "bar_date"], "n_bars", "last_load"
    )


def stream_hourly_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the intraday bars as a stream, with a restart midway, into a stored table of hourly bars."""
    outputs = Outputs(spark, out_dir)
    sink = HourlyBarsSink(outputs)
    replay_as_stream(
        read_table(spark, data_dir, "intraday_bars"), "bar_id", outputs, sink.consume
    )
    return sink.read()


def compounded_bar_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's cumulative product of close/open, using only bars with finite, positive prices."""
    open_px = col("open_px")
    close_px = col("close_px")
    ratio = when(
        is_finite(open_px, close_px) & (open_px > 0) & (close_px > 0),
        close_px / open_px,
    )
    ratios = read_table(spark, data_dir, "intraday_bars").select(
        "bar_id", "symbol", "bar_ts", ratio.alias("ratio")
    )
    compounded = with_running_product(
        ratios.distinct(), "ratio", "growth", ["bar_ts", "bar_id"], ["symbol"]
    )
    return compounded.select("bar_id", "symbol", "pos", "ratio", "growth")
