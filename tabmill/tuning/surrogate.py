"""Gaussian process surrogate model for scoring candidate parameter points from observed trials."""

import dataclasses
import math
from collections.abc import Sequence
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, avg, col, desc

from tabmill.arrow import to_matrix, to_vector
from tabmill.functions.arithmetic import population_stddev
from tabmill.operators.joins import apply_to_cogroups, lookup_join
from tabmill.scratch import checkpoint
from tabmill.session import estimate_shuffle_partitions

PREDICTION_SCHEMA = (
    "mu double, sigma double, band_lo double, band_hi double, improvement double"
)
CONFIDENCE_Z_SCORE = 1.96
MAX_OBSERVED_POINTS = 10_000
_KERNEL_CELLS_PER_BATCH = 1_000_000
_FACTOR_SCHEMA = "study long, point array<double>, summary array<double>, whitened_score double, whitener array<double>"


class ScoreSummary(NamedTuple):
    """Standardisation statistics, the best score and the optimisation direction (1 to maximise, -1 to minimise)."""

    mean: float
    spread: float
    best: float
    direction: int = 1


@dataclasses.dataclass(frozen=True)
class Surrogate:
    """A zero-mean Gaussian process with a Matern 3/2 kernel over standardised scores."""

    points: np.ndarray
    length: float
    whitener: np.ndarray
    whitened_scores: np.ndarray
    summary: ScoreSummary

    @classmethod
    def fit(
        cls,
        points: np.ndarray,
        scores: np.ndarray,
        noise: float,
        length_scales: np.ndarray,
        direction: int,
    ) -> Self:
        """Fit to the observed trials, selecting the length scale with the highest marginal likelihood."""
        stddev = scores.std() if scores.min() < scores.max() else 1.0
        summary = ScoreSummary(
            scores.mean(), stddev, direction * (direction * scores).max(), direction
        )
        models = [
            cls.condition(points, scores, np.full(len(scores), noise), scale, summary)
            for scale in length_scales
        ]
        return max(models, key=cls.log_likelihood)

    @classmethod
    def condition(
        cls,
        points: np.ndarray,
        scores: np.ndarray,
        noise: np.ndarray,
        length_scale: float,
        summary: ScoreSummary,
    ) -> Self:
        """Condition the process on scores with per-observation noise variances."""
        whitener = _invert_lower_triangular(
            np.linalg.cholesky(
                _matern_kernel(points, points, length_scale) + np.diag(noise)
            )
        )
        return cls(
            points,
            length_scale,
            whitener,
            whitener @ ((scores - summary.mean) / summary.spread),
            summary,
        )

    def log_likelihood(self) -> float:
        """Return the log marginal likelihood of the trials, up to an additive constant."""
        return (
            np.log(np.diag(self.whitener)).sum()
            - 0.5 * self.whitened_scores @ self.whitened_scores
        )

    def assess(self, candidates: np.ndarray) -> dict[str, np.ndarray]:
        """Return the posterior mean, standard deviation, 95% interval and expected improvement, in score units."""
        num_batches = math.ceil(
            len(candidates) * len(self.points) / _KERNEL_CELLS_PER_BATCH
        )
        mu, sigma = np.concatenate(
            [
                self._posterior(batch)
                for batch in np.array_split(candidates, num_batches)
            ],
            axis=1,
        )
        delta = self.summary.direction * (mu - self.summary.best)
        z = np.divide(delta, sigma, out=np.zeros_like(delta), where=sigma > 0)
        cdf = 0.5 * np.frompyfunc(math.erfc, 1, 1)(-z / math.sqrt(2)).astype(float)
        raw_improvement = delta * cdf + sigma * np.exp(-0.5 * z * z) / math.sqrt(
            2 * math.pi
        )
        margin = CONFIDENCE_Z_SCORE * sigma
        improvement = np.where(sigma > 0, np.maximum(raw_improvement, 0.0), 0.0)
        return {
            "mu": mu,
            "sigma": sigma,
            "band_lo": mu - margin,
            "band_hi": mu + margin,
            "improvement": improvement,
        }

    def transform(self, candidates: DataFrame, param_cols: Sequence[str]) -> DataFrame:
        """Append the outputs of ``assess`` as columns to a DataFrame of candidates."""

        @arrow_udf(PREDICTION_SCHEMA)
        def predict_udf(points: pa.Array) -> pa.Array:
            return pa.record_batch(self.assess(to_matrix(points))).to_struct_array()

        scored = candidates.withColumn("_assessment", predict_udf(array(*param_cols)))
        return scored.select(*candidates.columns, "_assessment.*")

    def _posterior(self, candidates: np.ndarray) -> np.ndarray:
        whitened_cov = (
            _matern_kernel(candidates, self.points, self.length) @ self.whitener.T
        )
        variance = np.maximum(1.0 - (whitened_cov * whitened_cov).sum(axis=1), 0.0)
        mean, stddev, *_ = self.summary
        return np.array(
            [
                mean + stddev * (whitened_cov @ self.whitened_scores),
                stddev * np.sqrt(variance),
            ]
        )


def score_study_candidates(
    trials: DataFrame,
    candidates: DataFrame,
    noise: float,
    length_scale: float = 1.0,
    most_tried_points: int = MAX_OBSERVED_POINTS,
) -> DataFrame:
    """Score candidates ``(study, key, point)`` with a surrogate fitted to each study's trials ``(study, point, score)``.

    Repeated trials of a point are averaged first and given a lower noise variance, which yields the same posterior.
    A study's observed points must fit in one kernel matrix, so their count is checked against ``most_tried_points``.
    The matrix is factorised once and stored row by row; the study's candidates are then distributed across as many
    tasks as needed.
    """
    score = col("score")
    stddev = population_stddev(score, if_constant=1.0)
    summaries = trials.groupBy("study").agg(
        array(avg(score), stddev, F.max(score)).alias("summary")
    )
    observations = checkpoint(
        trials.groupBy("study", "point").agg(
            avg(score).alias("score"), F.count("*").alias("repeats")
        )
    )
    oversized = (
        observations.groupBy("study").count().filter(col("count") > most_tried_points)
    )
    if largest := oversized.orderBy(desc("count")).take(20):
        details = ", ".join(f"study {study} has {count}" for study, count in largest)
        raise ValueError(
            f"Raise most_tried_points above {most_tried_points}, or leave out these studies: {details}."
        )

    def factorise(study: pa.Table) -> pa.Table:
        study = study.take(np.lexsort(to_matrix(study["point"]).T))
        noise_variances = noise / to_vector(study["repeats"])
        summary = ScoreSummary(*study["summary"][0].as_py())
        model = Surrogate.condition(
            to_matrix(study["point"]),
            to_vector(study["score"]),
            noise_variances,
            length_scale,
            summary,
        )
        offsets = np.cumsum(np.arange(len(study) + 1))
        lower_triangle = pa.ListArray.from_arrays(
            offsets, model.whitener[np.tri(len(study), dtype=bool)]
        )
        factor_cols = {
            "whitened_score": model.whitened_scores,
            "whitener": lower_triangle,
        }
        return pa.table(
            {name: study[name] for name in ("study", "point", "summary")} | factor_cols
        )

    def score_candidates(batch: pa.Table, factors: pa.Table) -> pa.Table:
        factors = factors.take(
            pc.sort_indices(pc.list_value_length(factors["whitener"]))
        )
        whitener = np.zeros((len(factors), len(factors)))
        summary = ScoreSummary(*factors["summary"][0].as_py())
        whitener[np.tri(len(factors), dtype=bool)] = pc.list_flatten(
            factors["whitener"]
        )
        model = Surrogate(
            to_matrix(factors["point"]),
            length_scale,
            whitener,
            to_vector(factors["whitened_score"]),
            summary,
        )
        return pa.table(
            {
                "key": batch["key"],
                "study": batch["study"],
                **model.assess(to_matrix(batch["point"])),
            }
        )

    by_study = (
        lookup_join(observations, summaries, ["study"])
        .repartition(estimate_shuffle_partitions(trials), "study")
        .groupBy("study")
    )
    factors_df = checkpoint(by_study.applyInArrow(factorise, _FACTOR_SCHEMA))
    return apply_to_cogroups(
        candidates,
        factors_df,
        ["study"],
        score_candidates,
        f"key long, study long, {PREDICTION_SCHEMA}",
    )


def _invert_lower_triangular(matrix: np.ndarray) -> np.ndarray:
    """Invert blockwise, recursively. A large general inverse can hang in OpenBLAS's threaded LU after a fork."""
    half = len(matrix) // 2
    if half < 32:
        return np.linalg.inv(matrix)
    top_inv = _invert_lower_triangular(matrix[:half, :half])
    bottom_inv = _invert_lower_triangular(matrix[half:, half:])
    return np.block(
        [
            [top_inv, matrix[:half, half:]],
            [-bottom_inv @ matrix[half:, :half] @ top_inv, bottom_inv],
        ]
    )


def _matern_kernel(
    left: np.ndarray, right: np.ndarray, length_scale: float
) -> np.ndarray:
    squared_distances = sum(np.square(x[:, None] - y) for x, y in zip(left.T, right.T))
    scaled_distances = np.sqrt(3.0 * squared_distances) / length_scale
    return (1.0 + scaled_distances) * np.exp(-scaled_distances)
