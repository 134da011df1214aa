"""Least-squares regression from sufficient statistics, computed in one pass and reused for any number of penalties."""

import dataclasses
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    covar_pop,
    greatest,
    lit,
    regr_slope,
    var_pop,
    when,
)

from tabmill.functions.columns import col


def fit_linear_by_group(
    df: DataFrame, group_cols: Sequence[str], x: str, y: str
) -> DataFrame:
    """Regress ``y`` on ``x`` per group by least squares, returning ``n_rows``, ``slope``, ``intercept`` and ``mse``."""
    x, y = col(x), col(y)
    slope = when(F.min(x) < F.max(x), regr_slope(y, x)).otherwise(0.0)
    return df.groupBy(*map(col, group_cols)).agg(
        count("*").alias("n_rows"),
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        greatest(var_pop(y) - slope * covar_pop(x, y), lit(0.0)).alias("mse"),
    )


@dataclasses.dataclass(frozen=True)
class Moments:
    """The Gram matrix of the features, a constant 1 and the target, in that order."""

    products: np.ndarray

    @property
    def rows(self) -> int:
        """The number of aggregated rows."""
        return int(self.products[-2, -2])

    def ridge(self, penalties: Sequence[float]) -> list[np.ndarray]:
        """Return, for each penalty, the weights (intercept last) that minimise MSE + penalty * squared coefficients."""
        means = self.products[-2] / self.rows
        covariance = self.products / self.rows - np.outer(means, means)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance[:-2, :-2])
        projected_cov = eigenvectors.T @ covariance[:-2, -1]
        coefs = [
            eigenvectors @ (projected_cov / (np.maximum(eigenvalues, 0.0) + penalty))
            for penalty in penalties
        ]
        return [np.append(coef, means[-1] - coef @ means[:-2]) for coef in coefs]

    def mean_squared_error(self, weights: np.ndarray) -> float | None:
        """Return the MSE of a linear model on the aggregated rows, or None if there are no rows."""
        residual_coef = np.append(weights, -1.0)
        return (
            max(float(residual_coef @ self.products @ residual_coef), 0.0) / self.rows
            if self.rows
            else None
        )
