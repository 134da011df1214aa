"""Hyperparameter searches over the penalty C and kernel gamma of a support-vector classifier.

Each search approximates the kernel using ``landmarks`` rows, limits each fit to ``max_passes`` passes over the data,
and logs in ``convergence`` whether every fit converged.
"""

import contextlib
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from tabmill.functions.logic import is_true
from tabmill.functions.missing import is_finite
from tabmill.learners.linear import MAX_PASSES
from tabmill.learners.svm import LANDMARKS, KernelCrossValidation
from tabmill.operators.joins import union_tables
from tabmill.operators.selection import flag_best
from tabmill.operators.splits import with_folds
from tabmill.plans.inputs import SEED, read_prepared_examples
from tabmill.scratch import materialize
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tabmill.tuning.search import (
    AdaptiveSearch,
    Bounds,
    Objective,
    Point,
    grid_points,
    random_points,
    run_trials,
)
from tabmill.tuning.surrogate import MAX_OBSERVED_POINTS, score_study_candidates

NUM_FOLDS = 3
# Base-10 logarithms of the penalty C and of the kernel's gamma.
BOUNDS = {"log_c": (-4.0, 5.0), "log_gamma": (-7.0, 1.0)}
STEPWISE_BOUNDS = {"log_c": (-4.0, 10.0), "log_gamma": (-6.6, -6.6)}
IMPROVEMENT_TOLERANCE = 1e-9


def svm_grid_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 20,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Cross-validate every point of a full grid in descending order. Per-fold scores are written to ``trials``."""
    param_grid = {
        name: [high - (high - low) * step / (steps - 1) for step in range(steps)]
        for name, (low, high) in reversed(BOUNDS.items())
    }
    outputs = Outputs(spark, out_dir)
    with _kernel_objective(data_dir, outputs, landmarks, max_passes) as objective:
        trials = outputs.write(
            "trials", run_trials(spark, objective, grid_points(param_grid))
        )
    return trials.select(
        "trial", *BOUNDS, col("mean_score").alias("mean_auc"), "is_best"
    )


def svm_random_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    draws: int = 100,
    seed: int = SEED,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Cross-validate uniformly sampled points. Per-fold scores are written to ``trials``."""
    points = random_points(BOUNDS, draws, seed)
    outputs = Outputs(spark, out_dir)
    with _kernel_objective(data_dir, outputs, landmarks, max_passes) as objective:
        trials = outputs.write("trials", run_trials(spark, objective, points))
        n_rows = lit(objective.shards.rows).cast("long").alias("n_rows")
    return trials.select(
        "trial", n_rows, *BOUNDS, col("mean_score").alias("mean_auc"), "is_best"
    )


def svm_adaptive_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    objective: Objective | None = None,
    bounds: Bounds = BOUNDS,
    initial_points: Sequence[Point] | None = None,
    trials: int = 33,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Run Bayesian optimisation, choosing trials by expected improvement. The objective defaults to the kernel SVM."""
    outputs = Outputs(spark, out_dir)
    default_objective = _kernel_objective(data_dir, outputs, landmarks, max_passes)
    with (
        contextlib.nullcontext(objective) if objective else default_objective
    ) as scorer:
        trial_log = AdaptiveSearch(scorer, bounds, outputs, SEED, initial_points).run(
            trials
        )
    return trial_log.select(
        "trial", "phase", *bounds, col("mean_score").alias("mean_auc"), "best_so_far"
    )


def svm_stepwise_search(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    trial_limits: tuple[int, ...] = (11, 21),
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Tune only the penalty over several runs, each resuming solely from the stored trials.

    ``beliefs`` stores the surrogate's mean, 95% interval and expected improvement along ``log_c`` at every step.
    """
    outputs = Outputs(spark, out_dir)
    with _kernel_objective(data_dir, outputs, landmarks, max_passes) as objective:
        search = AdaptiveSearch(objective, STEPWISE_BOUNDS, outputs, SEED, noise=1e-4)
        for trial_limit in trial_limits:
            trial_log = search.run(trial_limit)
            outputs.write("beliefs", search.beliefs("log_c"))
    return trial_log.select(
        "trial",
        "phase",
        "run_no",
        *STEPWISE_BOUNDS,
        col("mean_score").alias("mean_auc")
    )


def svm_penalty_curve(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    steps: int = 20,
    landmarks: int = LANDMARKS,
    max_passes: int = MAX_PASSES,
) -> DataFrame:
    """Evaluate the stepwise search's true objective at evenly spaced ``log_c`` values, using the same fixed gamma."""
    param_grid = {
        name: np.unique(np.linspace(low, high, steps)).tolist()
        for name, (low, high) in STEPWISE_BOUNDS.items()
    }
    outputs = Outputs(spark, out_dir)
    with _kernel_objective(data_dir, outputs, landmarks, max_passes) as objective:
        trials = run_trials(spark, objective, grid_points(param_grid))
    return trials.select(
        "trial", *STEPWISE_BOUNDS, col("mean_score").alias("mean_auc"), "is_best"
    )


def candidate_scoring(
    spark: SparkSession, data_dir: str, most_tried_points: int = MAX_OBSERVED_POINTS
) -> DataFrame:
    """Score each study's candidate points by expected improvement, and flag the one to evaluate next.

    Task memory is quadratic in a study's number of observed points. Studies exceeding ``most_tried_points`` are
    reported in an error, never truncated.
    """
    points = read_table(spark, data_dir, "search_points").filter(is_finite(*BOUNDS))
    points = points.select("study_id", "point_id", array(*BOUNDS), "score").toDF(
        "study", "key", "point", "score"
    )
    is_observed = is_true(is_finite("score"))
    candidates = points.filter(~is_observed).drop("score")
    scored = score_study_candidates(
        points.filter(is_observed),
        candidates,
        noise=1e-5,
        most_tried_points=most_tried_points,
    )
    improvement = when(
        col("improvement") >= IMPROVEMENT_TOLERANCE, col("improvement")
    ).otherwise(0.0)
    renamed = scored.withColumn("improvement", improvement).withColumnsRenamed(
        {"key": "point_id", "study": "study_id"}
    )
    return flag_best(
        materialize(renamed), "improvement", "point_id", ["study_id"], "is_next"
    )


@contextlib.contextmanager
def _kernel_objective(
    data_dir: str, outputs: Outputs, landmarks: int, passes: int
) -> Iterator[KernelCrossValidation]:
    stratified = with_folds(
        read_prepared_examples(outputs.spark, data_dir),
        "key",
        NUM_FOLDS,
        stratify="label",
    )
    with KernelCrossValidation(stratified, NUM_FOLDS, landmarks, passes) as objective:
        yield objective
        existing_logs = (
            [outputs.read("convergence")] if outputs.has("convergence") else []
        )
        outputs.write(
            "convergence",
            union_tables([*existing_logs, objective.convergence()]).distinct(),
        )
