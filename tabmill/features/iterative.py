"""Impute missing values by iteratively regressing each incomplete column on the others.

A naive implementation scans the table once per regression. However, among rows with the same missingness pattern,
each imputed value is a fixed linear function of the observed values, so one pass that computes a Gram matrix per
pattern covers all regressions. Gram matrices for the most frequent patterns are collected to the driver, up to the
``maxSums`` limit. Only rows with the remaining patterns are materialized and rescanned for each regression.
"""

import functools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator, Model
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    count_if,
    desc,
    isnull,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from tabmill.arrow import to_lists, to_matrix, to_vector
from tabmill.features.base import ColumnStage, param
from tabmill.functions.arithmetic import population_stddev
from tabmill.functions.columns import col
from tabmill.functions.missing import finite_or_null, count_non_null
from tabmill.learners.shards import sum_over_partitions
from tabmill.scratch import Store, workspace

RegressionStep = tuple[int, list[float]]
GramMatrixProvider = Callable[[int, list[RegressionStep]], np.ndarray]


class IterativeImputerModel(Model, ColumnStage):
    """Fills missing values with the column mean, then applies the fitted regressions. Finite values are unchanged."""

    means = param("means", "each column's mean")
    deviations = param(
        "deviations", "each column's standard deviation, 1 if it is constant"
    )
    steps = param(
        "steps",
        "pairs of a column number and its weights on all standardised columns and a constant",
    )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        names = self.getInputCols()
        steps = self.getOrDefault(self.steps)
        means = self.getOrDefault(self.means)
        deviations = self.getOrDefault(self.deviations)
        if not names:
            return dataset

        @arrow_udf("array<double>")
        def impute(rows: pa.Array) -> pa.Array:
            imputed = np.zeros((len(rows), len(names) + 1))
            if rows.null_count < len(rows):
                imputed[to_vector(rows.is_valid())] = _apply_regression_steps(
                    to_matrix(rows.drop_null()), steps
                )
            return to_lists(imputed)

        has_missing = count_non_null(map(finite_or_null, names)) < len(names)
        imputed_cols = [
            coalesce(finite_or_null(name), mean + stddev * F.col("_filled")[index])
            for index, (name, mean, stddev) in enumerate(zip(names, means, deviations))
        ]
        imputed_df = dataset.withColumn(
            "_filled",
            impute(when(has_missing, _standardise_row(names, means, deviations))),
        )
        return imputed_df.withColumns(
            dict(zip(self.output_names(), imputed_cols))
        ).drop("_filled")


class IterativeImputer(Estimator, ColumnStage):
    """Fits chained Bayesian ridge regressions, starting with the columns that have the fewest missing values.

    Null and non-finite values are treated as missing. Columns with no observed values are skipped.
    """

    sweeps = param("sweeps", "how often each incomplete column is regressed")
    maxSums = param(
        "maxSums",
        "the most per-pattern sums to fetch; rarer patterns stay on the cluster as rows",
    )
    defaults = {"sweeps": 10, "maxSums": 4_000_000}

    def _fit(self, dataset: DataFrame) -> IterativeImputerModel:
        values = [
            finite_or_null(col(name).cast("double")) for name in self.getInputCols()
        ]
        agg_exprs = [
            struct(count_if(x.isNull()), avg(x), population_stddev(x, if_constant=1.0))
            for x in values
        ]
        column_stats = zip(
            self.getInputCols(), self.output_names(), dataset.agg(*agg_exprs).first()
        )
        valid_stats = [
            (name, output_col, *stats)
            for name, output_col, stats in column_stats
            if stats[1] is not None
        ]
        names, output_cols, null_counts, means, deviations = (
            map(list, zip(*valid_stats)) if valid_stats else ([],) * 5
        )

        steps: list[RegressionStep] = []
        if order := sorted(
            (index for index, count in enumerate(null_counts) if count),
            key=null_counts.__getitem__,
        ):
            rows = dataset.select(
                _standardise_row(names, means, deviations).alias("row")
            )
            with workspace(dataset.sparkSession) as store:
                providers = self._product_sources(rows, len(names), store)
                for target in order * self.getOrDefault(self.sweeps):
                    gram = sum(provider(target, steps) for provider in providers)
                    steps.append((target, _fit_bayesian_ridge(gram, target).tolist()))
        return IterativeImputerModel(
            inputCols=names,
            outputCols=output_cols,
            means=means,
            deviations=deviations,
            steps=steps,
        )

    def _product_sources(
        self, rows: DataFrame, width: int, store: Store
    ) -> list[GramMatrixProvider]:
        """Return providers whose results sum to the current Gram matrix over rows where the target is observed."""
        max_patterns = max(self.getOrDefault(self.maxSums) // (width + 1) ** 2, 1)
        if 2**width <= max_patterns:
            return [_PatternGramMatrices(rows, width)]
        with_pattern_df = rows.withColumn("gaps", transform("row", isnull))
        top_patterns_df = (
            with_pattern_df.groupBy("gaps")
            .count()
            .orderBy(desc("count"), "gaps")
            .limit(max_patterns)
        )
        top_patterns_df = broadcast(store(top_patterns_df.drop("count")))
        common_df, rare_df = (
            with_pattern_df.join(top_patterns_df, "gaps", how).drop("gaps")
            for how in ("semi", "anti")
        )
        common_grams = _PatternGramMatrices(common_df, width)
        rare_df = store(rare_df)
        return (
            [common_grams]
            if rare_df.isEmpty()
            else [common_grams, functools.partial(_scanned_products, rare_df)]
        )


class _PatternGramMatrices:
    """One Gram matrix per missingness pattern, updated algebraically as each regression step is applied."""

    def __init__(self, rows: DataFrame, width: int):
        partials_df = rows.mapInArrow(
            _compute_gram_by_pattern, "gaps binary, products array<double>"
        )
        entries_df = partials_df.select(
            "gaps", posexplode("products").alias("cell", "product")
        )
        sums = (
            entries_df.groupBy("gaps", "cell")
            .agg(F.sum("product").alias("product"))
            .toArrow()
        )
        sums, size = (
            sums.sort_by([("gaps", "ascending"), ("cell", "ascending")]),
            width + 1,
        )
        self.products = to_vector(sums["product"]).reshape(-1, size, size).copy()
        self.gaps = np.array(
            [
                np.frombuffer(pattern, bool)
                for pattern in sums["gaps"][:: size * size].to_pylist()
            ]
        )
        self.applied = 0

    def __call__(self, target: int, steps: list[RegressionStep]) -> np.ndarray:
        for column, weights in steps[self.applied :]:
            update_matrix = np.eye(len(weights))
            is_missing = self.gaps[:, column]
            update_matrix[column] = weights
            self.products[is_missing] = (
                update_matrix @ self.products[is_missing] @ update_matrix.T
            )
        self.applied = len(steps)
        return self.products[~self.gaps[:, target]].sum(axis=0)


def _scanned_products(
    rows: DataFrame, target: int, steps: list[RegressionStep]
) -> np.ndarray:
    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[list[np.ndarray]]:
        for batch in batches:
            observed = to_matrix(batch["row"])
            imputed = _apply_regression_steps(
                observed[~np.isnan(observed[:, target])], steps
            )
            yield [imputed.T @ imputed]

    return sum_over_partitions(rows, compute_partial_grams)[0]


def _standardise_row(
    names: list[str], means: list[float], deviations: list[float]
) -> Column:
    z_scores = [
        (finite_or_null(name) - mean) / stddev
        for name, mean, stddev in zip(names, means, deviations)
    ]
    return array(*z_scores, lit(1.0))


def _apply_regression_steps(
    observed: np.ndarray, steps: list[RegressionStep]
) -> np.ndarray:
    missing_rows = [np.flatnonzero(mask) for mask in np.isnan(observed).T]
    imputed = np.nan_to_num(observed)
    for column, weights in steps:
        imputed[missing_rows[column], column] = imputed[missing_rows[column]] @ weights
    return imputed


def _compute_gram_by_pattern(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        observed = to_matrix(batch["row"])
        patterns = np.isnan(observed).view(f"V{observed.shape[1]}").ravel()
        order = np.argsort(patterns, kind="stable")
        masks, offsets = np.unique(patterns[order], return_index=True)
        grams = [
            (group.T @ group).ravel()
            for group in np.split(np.nan_to_num(observed[order]), offsets[1:])
        ]
        yield pa.record_batch(
            {
                "gaps": [mask.tobytes() for mask in masks],
                "products": to_lists(np.array(grams)),
            }
        )


def _fit_bayesian_ridge(
    products: np.ndarray, target: int, prior: float = 1e-6
) -> np.ndarray:
    """Regress the target column on the others, choosing the penalty by evidence maximisation (MacKay, 1992)."""
    num_rows = products[-1, -1]
    means = products[-1] / products[-1, -1]
    scatter = products - num_rows * np.outer(means, means)
    predictors = np.delete(np.arange(len(means) - 1), target)
    eigenvalues, eigenvectors = np.linalg.eigh(scatter[np.ix_(predictors, predictors)])
    eigenvalues = np.maximum(eigenvalues, 0.0)
    projected_xty = eigenvectors.T @ scatter[predictors, target]
    penalty = 1.0
    for _ in range(50):
        coefs = projected_xty / (eigenvalues + penalty)
        rss = max(
            scatter[target, target] - coefs @ (2 * projected_xty - eigenvalues * coefs),
            0.0,
        )
        effective_dof = (eigenvalues / (eigenvalues + penalty)).sum()
        weight_precision = (effective_dof + 2 * prior) / (coefs @ coefs + 2 * prior)
        noise_precision = (max(num_rows - effective_dof, 0.0) + 2 * prior) / (
            rss + 2 * prior
        )
        penalty = max(weight_precision / noise_precision, 1e-10 * num_rows)
    weights = np.zeros(len(means))
    weights[predictors] = eigenvectors @ (projected_xty / (eigenvalues + penalty))
    weights[-1] = means[target] - weights @ means
    return weights
