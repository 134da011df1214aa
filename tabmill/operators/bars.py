"""Resample price bars to coarser frequencies.

Aggregation uses *partial bars*, an intermediate state that retains the open and close timestamps and stores turnover
as a sum. Merging partial bars is associative and commutative, so the same aggregation supports initial rollups,
multi-level rollups, late-arriving data and streaming.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    inline,
    lit,
    struct,
    try_divide,
    unix_date,
    when,
)
from pyspark.sql.types import StructType

from tabmill.functions.columns import ColumnLike
from tabmill.functions.missing import nan_to_null
from tabmill.functions.periods import (
    FREQUENCY_ALIASES,
    Holidays,
    clock_bucket,
    date_bucket,
)
from tabmill.sources.stores import UpsertTable

BAR_VALUE_COLUMNS = (
    "open_px",
    "high_px",
    "low_px",
    "close_px",
    "volume",
    "wap",
    "trade_count",
)
_PARTIAL_VALUE_COLUMNS = (
    "opening",
    "high_px",
    "low_px",
    "closing",
    "volume",
    "turnover",
    "trade_count",
    "n_bars",
)
_TIMESTAMPED_PRICE_TYPE = "struct<bar_ts: timestamp_ntz, bar_id: long, price: double>"
_PARTIAL_SCHEMA = (
    f"opening {_TIMESTAMPED_PRICE_TYPE}, high_px double, low_px double, closing {_TIMESTAMPED_PRICE_TYPE}, "
    "volume long, turnover double, trade_count long, n_bars long"
)
_INTRADAY_GRAINS = ("U", "L", "S", "T", "H")


def deduplicate_bars(bars: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the columns required for resampling, plus ``extra_columns``, and drop duplicate rows."""
    return bars.select(
        "bar_id", "symbol", "bar_ts", *BAR_VALUE_COLUMNS, *extra_columns
    ).distinct()


def to_partial_bars(bars: DataFrame) -> DataFrame:
    """Convert bars to partial bars, replacing NaN with null. Bars are ordered by ``bar_ts``, then ``bar_id``."""

    def timestamped_price(name: str) -> Column:
        return when(
            nan_to_null(name).isNotNull(),
            struct("bar_ts", "bar_id", col(name).alias("price")),
        )

    return bars.withColumns(
        {
            "opening": timestamped_price("open_px"),
            "high_px": nan_to_null("high_px"),
            "low_px": nan_to_null("low_px"),
            "closing": timestamped_price("close_px"),
            "turnover": nan_to_null("wap") * col("volume"),
            "n_bars": lit(1).cast("long"),
        }
    ).drop("open_px", "close_px", "wap")


def merge_partial_bars(
    partials: DataFrame, by: Sequence[ColumnLike], *extra_aggs: Column
) -> DataFrame:
    """Merge partial bars into one per group, also computing any ``extra_aggs``."""
    agg_funcs = (F.min, F.max, F.min, F.max, F.sum, F.sum, F.sum, F.sum)
    return partials.groupBy(*by).agg(
        *[
            func(name).alias(name)
            for func, name in zip(agg_funcs, _PARTIAL_VALUE_COLUMNS)
        ],
        *extra_aggs,
    )


def finalize_bars(
    partials: DataFrame, keys: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Convert partial bars to bars with a volume-weighted average price, dropping periods with no open price."""
    volume = coalesce("volume", lit(0))
    return partials.filter(col("opening").isNotNull()).select(
        *keys,
        col("opening.price").alias("open_px"),
        "high_px",
        "low_px",
        col("closing.price").alias("close_px"),
        volume.alias("volume"),
        try_divide(coalesce("turnover", lit(0.0)), volume).alias("wap"),
        coalesce("trade_count", lit(0)).alias("trade_count"),
        *extra_columns,
    )


def aggregate_daily_partials(bars: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate to one partial bar per ``symbol`` and ``bar_date``."""
    return merge_partial_bars(
        to_partial_bars(bars),
        ["symbol", col("bar_ts").cast("date").alias("bar_date")],
        *extra_aggs,
    )


def resample_daily(bars: DataFrame) -> DataFrame:
    """Resample to one bar per ``symbol`` and ``bar_date``."""
    return finalize_bars(
        aggregate_daily_partials(deduplicate_bars(bars)), ["symbol", "bar_date"]
    )


def resample_calendar(
    bars: DataFrame, freqs: Sequence[str], holidays: Holidays = ()
) -> DataFrame:
    """Resample to one bar per ``freq``, ``symbol`` and ``bucket_date``, rolling up from a single daily aggregate."""
    bucket_exprs = {freq: date_bucket("bar_date", freq, holidays) for freq in freqs}
    return _roll_up(
        aggregate_daily_partials(deduplicate_bars(bars)), bucket_exprs, "bucket_date"
    )


def resample_intraday(bars: DataFrame, freqs: Sequence[str]) -> DataFrame:
    """Resample to one bar per ``freq``, ``symbol`` and ``bucket_ts``, rolling up from the finest frequency."""
    freq_codes = {FREQUENCY_ALIASES.get(freq, freq) for freq in freqs}
    grain = next((code for code in _INTRADAY_GRAINS if code in freq_codes), "H")
    partials = merge_partial_bars(
        to_partial_bars(deduplicate_bars(bars)),
        ["symbol", clock_bucket("bar_ts", grain).alias("start")],
    )
    return _roll_up(
        partials, {freq: clock_bucket("start", freq) for freq in freqs}, "bucket_ts"
    )


class BarTable:
    """A persistent table of partial bars per symbol and period, updated incrementally with new and late bars.

    The table is partitioned by week, and each load rewrites only the affected partitions. ``max_columns`` lists
    additional integer columns that are merged by taking the maximum.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        period_col: str,
        period_type: str,
        max_columns: Sequence[str] = (),
    ):
        self.keys = ["symbol", period_col]
        self.latest = max_columns
        column_defs = [
            f"symbol string, {period_col} {period_type}",
            _PARTIAL_SCHEMA,
            *[f"{name} int" for name in max_columns],
        ]
        week = floor(unix_date(col(period_col).cast("date")) / 7)
        self.stored = UpsertTable(
            spark, path, StructType.fromDDL(", ".join(column_defs)), week
        )

    def add(self, partials: DataFrame, load_id: str) -> None:
        """Upsert partial bars, skipping the load if ``load_id`` has already been committed."""
        max_aggs = [F.max(name).alias(name) for name in self.latest]
        self.stored.merge(
            partials,
            lambda old, new: merge_partial_bars(
                old.unionByName(new), self.keys, *max_aggs
            ),
            load_id,
        )

    def read(self) -> DataFrame:
        """Return the current partial bars."""
        return self.stored.read()


def _roll_up(
    partials: DataFrame, bucket_exprs: dict[str, Column], bucket_col: str
) -> DataFrame:
    buckets = array(
        *[
            struct(lit(freq).alias("freq"), expr.alias(bucket_col))
            for freq, expr in bucket_exprs.items()
        ]
    )
    keys = ["freq", "symbol", bucket_col]
    return finalize_bars(
        merge_partial_bars(
            partials.select("symbol", *_PARTIAL_VALUE_COLUMNS, inline(buckets)), keys
        ),
        keys,
    )
