"""Hyperparameter tuning by grid search, random search and Bayesian optimisation.

An objective takes a list of parameter points and returns the fold scores for each. Passing all points in one call lets
it fit them in shared passes over the data.
"""

import dataclasses
import functools
import itertools
import statistics
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tabmill.functions.draws import uniform
from tabmill.learners.base import Learner
from tabmill.operators.joins import run_and_union
from tabmill.operators.metrics import roc_auc
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import literal_table
from tabmill.tuning.surrogate import PREDICTION_SCHEMA, Surrogate
from tabmill.tuning.validation import cross_predict

Point = Mapping[str, float]
Bounds = Mapping[str, tuple[float, float]]
Objective = Callable[[Sequence[Point]], Sequence[Sequence[float | None]]]

_DUPLICATE_POINT_TOLERANCE = 1e-7
_LENGTH_SCALES = np.logspace(-2, 1, 25)
_CANDIDATES_PER_TASK = 25_000


def grid_points(param_grid: Mapping[str, Sequence[float]]) -> list[Point]:
    """Return the Cartesian product of the parameter values, with the last parameter varying fastest."""
    return [
        dict(zip(param_grid, values))
        for values in itertools.product(*param_grid.values())
    ]


def random_points(
    bounds: Bounds, num_points: int, seed: int | Sequence[int]
) -> list[Point]:
    """Sample seeded random points, drawing each parameter independently and uniformly within its bounds."""
    lows, highs = zip(*bounds.values())
    samples = np.random.default_rng(seed).uniform(
        lows, highs, (num_points, len(bounds))
    )
    return [dict(zip(bounds, values)) for values in samples.tolist()]


def make_cv_objective(
    make_learner: Callable[[Point], Learner], examples: DataFrame, folds: int
) -> Objective:
    """Build an objective that cross-validates a learner for each point and returns its held-out ROC AUC per fold."""

    def objective(points: Sequence[Point]) -> list[list[float | None]]:
        learners = dict(enumerate(map(make_learner, points)))
        predict = functools.partial(cross_predict, examples=examples, folds=folds)
        scores = run_and_union(examples.sparkSession, predict, learners, "trial")
        auc_rows = roc_auc(scores, "label", "score", ["trial", "fold"]).collect()
        aucs = {(row["trial"], row["fold"]): row["auc"] for row in auc_rows}
        return [
            [aucs.get((trial, fold)) for fold in range(folds)] for trial in learners
        ]

    return objective


def mean_score(fold_scores: Sequence[float | None]) -> float | None:
    """Return the mean of the non-null fold scores, or None if there are none."""
    valid_scores = [score for score in fold_scores if score is not None]
    return statistics.fmean(valid_scores) if valid_scores else None


def run_trials(
    spark: SparkSession, objective: Objective, points: Sequence[Point]
) -> DataFrame:
    """Evaluate each point and return its ``trial``, parameters, ``fold_scores``, ``mean_score`` and ``is_best``."""
    fold_scores = objective(points)
    means = [mean_score(scores) for scores in fold_scores]
    best_trial = int(np.nan_to_num(np.array(means, float), nan=-np.inf).argmax())
    rows = [
        (trial, *point.values(), scores, mean, trial == best_trial)
        for trial, (point, scores, mean) in enumerate(zip(points, fold_scores, means))
    ]
    return literal_table(
        spark, rows, f"trial int, {_trial_schema(points[0])}, is_best boolean"
    )


@dataclasses.dataclass(frozen=True)
class AdaptiveSearch:
    """Bayesian optimisation: evaluates a few initial points, then picks candidates by highest expected improvement.

    Each completed trial is appended to the ``trials`` log, and each proposal depends only on the seed and the logged
    trials. A resumed search therefore evaluates exactly the same points as an uninterrupted one.
    """

    objective: Objective
    bounds: Bounds
    outputs: Outputs
    seed: int
    starting_points: Sequence[Point] | None = None
    noise: float = 1e-5
    candidates: int = 100_000
    maximise: bool = True

    def __post_init__(self) -> None:
        if not any(
            high - low > 1000 * _DUPLICATE_POINT_TOLERANCE
            for low, high in self.bounds.values()
        ):
            raise ValueError(
                "The bounds leave no room to search in; give a tiny parameter as its logarithm."
            )

    def run(self, max_trials: int) -> DataFrame:
        """Run until the log has ``max_trials`` trials and return it. ``run_no`` counts the calls that added trials."""
        logged = (
            self.outputs.read_log("trials").orderBy("trial").take(max_trials)
            if self.outputs.has("trials")
            else []
        )
        trials = [row.asDict() for row in logged]
        run_no = max((trial["run_no"] for trial in trials), default=0) + 1
        initial_points = self.starting_points or random_points(
            self.bounds, 3, self.seed
        )
        schema = f"trial int, phase string, run_no int, {_trial_schema(self.bounds)}, best_so_far double"
        for trial_no in range(len(trials), max_trials):
            phase, point = (
                ("initial", initial_points[trial_no])
                if trial_no < len(initial_points)
                else ("guided", self._propose(trials))
            )
            (fold_scores,) = self.objective([point])
            trial = {
                "trial": trial_no,
                "phase": phase,
                "run_no": run_no,
                **{name: point[name] for name in self.bounds},
            }
            trials.append(
                trial
                | {"fold_scores": fold_scores, "mean_score": mean_score(fold_scores)}
            )
            valid_scores = [
                record["mean_score"]
                for record in trials
                if record["mean_score"] is not None
            ]
            trials[-1]["best_so_far"] = (max if self.maximise else min)(
                valid_scores, default=None
            )
            trial_df = literal_table(self.outputs.spark, [trials[-1].values()], schema)
            self.outputs.append("trials", trial_df, f"trial{trial_no}")
        return self.outputs.read_log("trials")

    def beliefs(self, param_name: str, steps: int = 100) -> DataFrame:
        """Return the posterior along one parameter at each guided trial, with the others fixed at that trial's values."""
        trials = [
            row.asDict()
            for row in self.outputs.read_log("trials").orderBy("trial").collect()
        ]
        values = np.linspace(*self.bounds[param_name], steps)
        rows = []
        for trial in trials:
            if trial["phase"] == "guided" and (
                surrogate := self._surrogate(trials[: trial["trial"]])
            ):
                slice_points = self._coordinates(
                    [trial | {param_name: value} for value in values]
                )
                curve = np.column_stack(
                    [values, *surrogate.assess(slice_points).values()]
                )
                rows += [(trial["trial"], *curve_row) for curve_row in curve.tolist()]
        return literal_table(
            self.outputs.spark,
            rows,
            f"trial int, {param_name} double, {PREDICTION_SCHEMA}",
        )

    def _surrogate(self, trials: list[dict]) -> Surrogate | None:
        scored = [trial for trial in trials if trial["mean_score"] is not None]
        if not scored:
            return None
        scores = np.array([trial["mean_score"] for trial in scored])
        length_scales = _LENGTH_SCALES * max(
            high - low for low, high in self.bounds.values()
        )
        return Surrogate.fit(
            self._coordinates(scored),
            scores,
            self.noise,
            length_scales,
            1 if self.maximise else -1,
        )

    def _propose(self, trials: list[dict]) -> Point:
        trial_no = len(trials)
        fallback_points = (
            random_points(self.bounds, 1, [self.seed, trial_no, attempt])[0]
            for attempt in itertools.count()
        )
        surrogate = self._surrogate(trials)
        point = (
            self._most_promising(surrogate, trial_no)
            if surrogate
            else next(fallback_points)
        )
        while (
            (
                np.abs(self._coordinates(trials) - self._coordinates([point]))
                <= _DUPLICATE_POINT_TOLERANCE
            )
            .all(axis=1)
            .any()
        ):
            point = next(fallback_points)
        return point

    def _most_promising(self, surrogate: Surrogate, trial_no: int) -> Point:
        param_cols = [
            uniform(f"{name}:{self.seed}", "id", low=low, high=high).alias(name)
            for name, (low, high) in self.bounds.items()
        ]
        start_id = trial_no * self.candidates
        num_partitions = max(self.candidates // _CANDIDATES_PER_TASK, 1)
        candidates_df = self.outputs.spark.range(
            start_id, start_id + self.candidates, numPartitions=num_partitions
        ).select("id", *param_cols)
        best = (
            surrogate.transform(candidates_df, list(self.bounds))
            .orderBy(desc("improvement"), "id")
            .first()
        )
        return {name: best[name] for name in self.bounds}

    def _coordinates(self, points: Sequence[Point]) -> np.ndarray:
        return np.array(
            [[point[name] for name in self.bounds] for point in points], float
        )


def _trial_schema(parameters: Mapping[str, object]) -> str:
    return ", ".join(
        [
            *[f"{name} double" for name in parameters],
            "fold_scores array<double>",
            "mean_score double",
        ]
    )
