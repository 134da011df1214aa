"""Grouped aggregates and contingency tables. Rows with a null group key are dropped."""

import dataclasses
import functools
import operator
from collections.abc import Callable, Iterator, Mapping, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, count, count_if, lit, try_divide, when
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tabmill.functions.bands import band
from tabmill.functions.columns import ColumnLike, col
from tabmill.scratch import checkpoint


@dataclasses.dataclass(frozen=True)
class CustomAggregate:
    """A user-defined Python aggregate that uses partial aggregation, so no task has to hold a whole group.

    ``partial`` reduces any subset of a group's values to ``width`` numbers. Spark sums the partial results
    element-wise, and ``finish`` computes the final value from the sums.
    """

    column: str
    partial: Callable[[pd.Series], Sequence[float]]
    finish: Callable[..., Column]
    width: int = 1


def aggregate_by(
    df: DataFrame, by: Sequence[str], **aggregates: Column | CustomAggregate
) -> DataFrame:
    """Return one row per group with the named aggregates, which may be built-in or user-defined."""
    valid_df = _drop_null_keys(df, by)
    custom_aggs = {
        name: spec
        for name, spec in aggregates.items()
        if isinstance(spec, CustomAggregate)
    }
    native_aggs = [
        spec.alias(name) for name, spec in aggregates.items() if name not in custom_aggs
    ]
    if custom_aggs and not by:
        raise ValueError("A caller-supplied aggregate needs at least one group key.")
    results = [valid_df.groupBy(*map(col, by)).agg(*native_aggs)] if native_aggs else []
    if custom_aggs:
        results.append(_aggregate_custom(valid_df, by, custom_aggs))
    joined = functools.reduce(lambda left, right: left.join(right, list(by)), results)
    return joined.select(*map(col, [*by, *aggregates]))


def crosstab(
    df: DataFrame,
    by: Sequence[str],
    pivot_col: str,
    names: Mapping[object, str],
    aggregate: Column | CustomAggregate,
) -> DataFrame:
    """Build a pivot table of one aggregate. Empty cells are null.

    ``names`` maps each value of ``pivot_col`` to its output column, so the schema is known without a scan.
    """
    cells = aggregate_by(
        df.where(col(pivot_col).isin(list(names))), [*by, pivot_col], _cell=aggregate
    )
    pivot_exprs = [
        F.max(when(col(pivot_col) == value, F.col("_cell"))).alias(name)
        for value, name in names.items()
    ]
    return cells.groupBy(*map(col, by)).agg(*pivot_exprs)


def count_crosstab(
    df: DataFrame, by: Sequence[str], pivot_col: str, names: Mapping[object, str]
) -> DataFrame:
    """Build a pivot table of row counts. Empty cells are 0."""
    filtered_df = _drop_null_keys(df, by).where(col(pivot_col).isin(list(names)))
    counts = [
        count_if(col(pivot_col) == value).alias(name) for value, name in names.items()
    ]
    return filtered_df.groupBy(*map(col, by)).agg(*counts)


def with_column_shares(
    df: DataFrame,
    names: Mapping[str, str],
    share_fn: Callable[[Column, Column], Column] = try_divide,
) -> DataFrame:
    """Add ``share_fn(value, column total)`` for each ``{input: output}`` column pair; defaults to value / total."""
    df = checkpoint(df)
    totals = df.agg(*[coalesce(F.sum(col(name)), lit(0)) for name in names]).first()
    return df.withColumns(
        {
            names[name]: share_fn(col(name), lit(total))
            for name, total in zip(names, totals)
        }
    )


def with_band(
    df: DataFrame,
    value: ColumnLike,
    edges: Sequence[float],
    include_lowest: bool = False,
) -> DataFrame:
    """Bin ``value`` and add ``band``, ``band_lo`` and ``band_hi``, which are null for values outside the edges."""
    band_struct = F.col("_band")
    columns = {
        "band": band_struct["band"],
        "band_lo": band_struct["lo"],
        "band_hi": band_struct["hi"],
    }
    return (
        df.withColumn("_band", band(value, edges, include_lowest))
        .withColumns(columns)
        .drop("_band")
    )


def rate_by_band(
    df: DataFrame,
    value: ColumnLike,
    edges: Sequence[float],
    by: str,
    outcome: str,
    include_lowest: bool = False,
) -> DataFrame:
    """Count (``n_labelled``) and average (``rate``) the non-null outcomes per numeric band and category."""
    banded = with_band(df.where(col(outcome).isNotNull()), value, edges, include_lowest)
    return aggregate_by(
        banded,
        ["band", by, "band_lo", "band_hi"],
        n_labelled=count("*"),
        rate=avg(col(outcome)),
    )


def _drop_null_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    return df.where(
        functools.reduce(
            operator.and_, [col(name).isNotNull() for name in by], lit(True)
        )
    )


def _aggregate_custom(
    df: DataFrame, by: Sequence[str], aggregates: Mapping[str, CustomAggregate]
) -> DataFrame:
    keys = [f"key{index}" for index in range(len(by))]
    partials = {
        f"value{index}": spec.partial for index, spec in enumerate(aggregates.values())
    }
    inputs = df.select(
        *map(col, by), *[col(spec.column) for spec in aggregates.values()]
    ).toDF(*keys, *partials)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = (
                pa.table(batch)
                .group_by(keys, use_threads=False)
                .aggregate([(name, "list") for name in partials])
            )
            reduced = groups.select(keys)
            for name, partial in partials.items():
                sums = [
                    [float(x) for x in partial(group.values.to_pandas())]
                    for group in groups[f"{name}_list"]
                ]
                reduced = reduced.append_column(
                    name, pa.array(sums, pa.list_(pa.float64()))
                )
            yield from reduced.to_batches()

    schema = StructType(
        [
            *inputs.schema[: len(by)],
            *[StructField(name, ArrayType(DoubleType())) for name in partials],
        ]
    )
    final_aggs = [
        spec.finish(*[F.sum(F.col(name)[index]) for index in range(spec.width)])
        for name, spec in zip(partials, aggregates.values())
    ]
    return (
        inputs.mapInArrow(aggregate_batches, schema)
        .groupBy(*keys)
        .agg(*final_aggs)
        .toDF(*by, *aggregates)
    )
