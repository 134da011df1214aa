"""Global and per-group column scaling, and row-wise L2 normalisation."""

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_size,
    avg,
    coalesce,
    lit,
    try_divide,
    when,
    zip_with,
)

from tabmill.features.base import ColumnStage, param
from tabmill.functions import arrays
from tabmill.functions.arithmetic import population_stddev
from tabmill.functions.columns import col
from tabmill.functions.missing import nan_to_null
from tabmill.operators.joins import lookup_join


class ColumnScalerModel(Model, ColumnStage):
    """Computes ``(value - offset) / spread``, then rescales from 0..1 to ``outputRange``."""

    offsets = param("offsets", "what is subtracted from each column")
    spreads = param(
        "spreads", "what each column is divided by; 0 for a constant column"
    )
    outputRange = param("outputRange", "where scaled values of 0 and 1 end up")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        low, high = self.getOrDefault(self.outputRange)
        stats = zip(
            self.getInputCols(),
            self.getOrDefault(self.offsets),
            self.getOrDefault(self.spreads),
        )
        scaled = [
            low + (high - low) * _scale_column(name, lit(offset), lit(spread))
            for name, offset, spread in stats
        ]
        return dataset.withColumns(dict(zip(self.output_names(), scaled)))


class ColumnScaler(Estimator, ColumnStage):
    """Fits a scaler for numeric columns. Null and NaN are ignored and map to null; constant columns scale to 0."""

    method = param(
        "method", "standard (mean and population deviation), minmax or maxabs"
    )
    outputRange = param("outputRange", "where scaled values of 0 and 1 end up")
    defaults = {"method": "standard", "outputRange": [0.0, 1.0]}

    def _fit(self, dataset: DataFrame) -> ColumnScalerModel:
        method = self.getOrDefault(self.method)
        names = self.getInputCols()
        stats_df = fit_group_scaling(dataset, [], names, method)
        stats = stats_df.select(
            *[expr for name in names for expr in _offset_and_spread(name, method)]
        ).first()
        return ColumnScalerModel(
            offsets=list(stats[0::2]),
            spreads=list(stats[1::2]),
            outputRange=self.getOrDefault(self.outputRange),
            **self.column_params(),
        )


def fit_group_scaling(
    df: DataFrame, by: Sequence[str], columns: Sequence[str], method: str
) -> DataFrame:
    """Compute the scaling statistics for ``method``, one row per group, named like ``fare_mean`` or ``fare_max``."""
    agg_exprs = [
        expr.alias(f"{name}_{stat}")
        for name in columns
        for stat, expr in _scaling_statistics(name, method).items()
    ]
    return df.groupBy(*map(col, by)).agg(*agg_exprs)


def apply_group_scaling(
    df: DataFrame,
    stats_df: DataFrame,
    by: Sequence[str],
    column_map: Mapping[str, str],
    method: str,
) -> DataFrame:
    """Scale each ``{input: output}`` column using its group's statistics. Groups without statistics scale to 0."""
    scaled = {
        alias: _scale_column(name, *_offset_and_spread(name, method))
        for name, alias in column_map.items()
    }
    return (
        lookup_join(df, stats_df, by)
        .withColumns(scaled)
        .drop(*set(stats_df.columns) - set(by))
    )


class RowNormalizer(Transformer, ColumnStage):
    """Scales each row's vector to unit L2 norm. Zero vectors are left unchanged."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(
            dict(zip(self.output_names(), map(_l2_normalize, self.getInputCols())))
        )


def _l2_normalize(name: str) -> Column:
    vector = col(name).cast("array<double>")
    norms = array_repeat(arrays.norm(vector), array_size(vector))
    return zip_with(
        vector, norms, lambda value, norm: coalesce(try_divide(value, norm), value)
    )


def _scaling_statistics(name: str, method: str) -> dict[str, Column]:
    value = nan_to_null(col(name).cast("double"))
    match method:
        case "standard":
            return {"mean": avg(value), "std": population_stddev(value)}
        case "minmax":
            return {"min": F.min(value), "max": F.max(value)}
        case "maxabs":
            return {"maxabs": F.max(F.abs(value))}
    raise ValueError(f"Unknown scaling method {method!r}.")


def _offset_and_spread(name: str, method: str) -> tuple[Column, Column]:
    if method == "standard":
        return col(f"{name}_mean"), col(f"{name}_std")
    if method == "minmax":
        return col(f"{name}_min"), col(f"{name}_max") - col(f"{name}_min")
    return lit(0.0), col(f"{name}_maxabs")


def _scale_column(name: str, offset: Column, spread: Column) -> Column:
    value = nan_to_null(col(name).cast("double"))
    return when(
        value.isNotNull(),
        coalesce(try_divide(value - offset, spread.cast("double")), lit(0.0)),
    )
