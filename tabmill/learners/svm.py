"""Support-vector machines as linear models over explicit feature maps, so cost scales linearly with the row count."""

import dataclasses
import functools
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, posexplode, var_pop

from tabmill.features.polynomials import PolynomialTerms
from tabmill.features.scalers import ColumnScaler, ColumnScalerModel
from tabmill.functions import arrays
from tabmill.learners.base import UntrainedModel, class_counts, sample_features
from tabmill.learners.linear import (
    MAX_PASSES,
    SQUARED_HINGE,
    Basis,
    Fit,
    LinearModels,
    ProjectedBasis,
    fit_linear,
    insensitive_loss,
    linear_outputs,
    with_intercept,
)
from tabmill.learners.shards import ExampleShards, Shard
from tabmill.operators import curves
from tabmill.sources.tables import literal_table

LANDMARKS = 64
# A kernel is narrow if its median value among the landmarks is below this threshold.
_NARROW = 0.1


def sample_landmarks(
    examples: DataFrame, n_landmarks: int = LANDMARKS, seed: int = 0
) -> np.ndarray:
    """Sample random feature vectors to use as landmarks for kernel approximation."""
    return sample_features(examples, n_landmarks, f"landmarks:{seed}")


class RadialBasis:
    """Nystrom features of the RBF kernel ``exp(-gamma * squared distance)`` (Williams and Seeger, 2001).

    The kernel's constant term is absorbed into the intercept. This preserves precision for a very small ``gamma``,
    where all kernel values are within rounding error of 1.
    """

    def __init__(self, landmarks: np.ndarray, gamma: float, size: int = LANDMARKS):
        self.centre = landmarks.mean(axis=0)
        centred = landmarks - self.centre
        self.exponents = gamma * np.vstack(
            [2 * centred.T, -np.ones(len(centred)), -(centred * centred).sum(axis=1)]
        )
        kernel_matrix = _kernel_minus_one(self.centre, self.exponents, landmarks)
        self.narrow = np.median(kernel_matrix) + 1 < _NARROW
        means = kernel_matrix.mean(axis=0)
        eigenvalues, eigenvectors = np.linalg.eigh(
            kernel_matrix - means - means[:, None] + means.mean()
        )
        above_tolerance = eigenvalues > max(1e-10 * eigenvalues.max(), 1e-200)
        self.projection = np.zeros((len(landmarks), size + 1))
        self.projection[:, : above_tolerance.sum()] = eigenvectors[
            :, above_tolerance
        ] / np.sqrt(eigenvalues[above_tolerance])
        self.shift = (np.arange(size + 1) == size) - means @ self.projection

    def __call__(self, features: np.ndarray) -> np.ndarray:
        terms = (
            _kernel_minus_one(self.centre, self.exponents, features) @ self.projection
        )
        terms += self.shift
        return terms

    def for_many_passes(self) -> Basis:
        """Return an equivalent basis that is cheaper to fit, or this basis if the kernel is narrow.

        With a narrow kernel, the scores of rows far from all landmarks differ only by rounding error, so reordering
        the floating-point operations would change their ranking.
        """
        if self.narrow:
            return self
        kernel = functools.partial(
            _kernel_with_intercept,
            self.centre,
            np.pad(self.exponents, [(0, 0), (0, 1)]),
        )
        return ProjectedBasis(kernel, np.vstack([self.projection, self.shift]))


@dataclasses.dataclass(frozen=True)
class SupportVectorModel:
    """A fitted SVM with one decision function for binary problems, otherwise one per class (one-vs-rest)."""

    classes: list[float]
    margins: LinearModels

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction`` and ``score``, which is the decision value for the largest class label."""
        margins = col("_margins")
        class_index = (
            (margins[0] > 0).cast("int")
            if len(self.classes) == 2
            else arrays.argmax(margins)
        )
        prediction_cols = {
            "prediction": get(lit(self.classes), class_index),
            "score": arrays.element(margins, -1),
        }
        scored = df.withColumn("_margins", linear_outputs(self.margins, "features"))
        return scored.withColumns(prediction_cols).drop("_margins")


@dataclasses.dataclass(frozen=True)
class SupportVectorClassifier:
    """A squared-hinge SVM: linear, or with an RBF kernel approximated from ``landmarks`` rows if ``gamma`` is set."""

    c: float = 1.0
    gamma: float | None = None
    landmarks: int = LANDMARKS

    def fit(self, examples: DataFrame) -> SupportVectorModel | UntrainedModel:
        classes = list(class_counts(examples))
        if not classes:
            return UntrainedModel()
        basis = with_intercept
        if self.gamma is not None:
            basis = RadialBasis(
                sample_landmarks(examples, self.landmarks), self.gamma, self.landmarks
            )
        fits = [
            Fit(self.c, positive=label)
            for label in (classes[1:] if len(classes) == 2 else classes)
        ]
        with ExampleShards(
            examples.select("key", "features", "label", lit(0).alias("fold"))
        ) as shards:
            return SupportVectorModel(
                classes, fit_linear(shards, fits, [basis], SQUARED_HINGE)
            )


def compute_default_gamma(examples: DataFrame) -> float:
    """Return the conventional RBF gamma: ``1 / (number of features * variance of all feature values)``."""
    values = examples.select(posexplode("features").alias("feature", "value"))
    scaled_variance = values.agg((F.max("feature") + 1) * var_pop("value")).first()[0]
    return 1 / scaled_variance if scaled_variance else 1.0


@dataclasses.dataclass(frozen=True)
class SupportVectorRegressorModel:
    """A linear model over polynomial terms of standardised features, predicting on the label's original scale."""

    scaler: ColumnScalerModel
    degree: int
    line: LinearModels

    def transform(self, df: DataFrame) -> DataFrame:
        mean, stddev = (
            self.scaler.getOrDefault(name)[-1] for name in ("offsets", "spreads")
        )
        terms = _build_standardised_terms(
            df.withColumn("_target", lit(0.0)), self.scaler, self.degree
        )
        prediction = mean + stddev * linear_outputs(self.line, "terms")[0]
        return terms.select(*df.columns, prediction.alias("prediction"))


@dataclasses.dataclass(frozen=True)
class SupportVectorRegressor:
    """Epsilon-insensitive regression on standardised features and label, with a polynomial kernel of ``degree``."""

    c: float = 1.0
    epsilon: float = 0.1
    degree: int = 1

    def fit(self, examples: DataFrame) -> SupportVectorRegressorModel | UntrainedModel:
        first_row = examples.first()
        if first_row is None:
            return UntrainedModel()
        feature_cols = [f"_x{index}" for index in range(len(first_row["features"]))]
        df = examples.withColumn("_target", col("label"))
        scaler = ColumnScaler(inputCols=[*feature_cols, "_target"]).fit(
            _features_to_columns(df, feature_cols)
        )
        terms = _build_standardised_terms(df, scaler, self.degree).select(
            "key", "terms", "_target", lit(0)
        )
        with ExampleShards(terms.toDF("key", "features", "label", "fold")) as shards:
            model = fit_linear(
                shards,
                [Fit(self.c, positive=None)],
                [with_intercept],
                insensitive_loss(self.epsilon),
            )
        return SupportVectorRegressorModel(scaler, self.degree, model)


class KernelCrossValidation:
    """A hyperparameter search objective: the per-fold ROC AUC of RBF classifiers at points ``{log_c, log_gamma}``.

    All points and folds in a call are fitted in the same passes. Each fold's landmarks are sampled from its training
    rows to avoid leakage from the held-out fold. Use as a context manager so that the cached rows are unpersisted.
    """

    def __init__(
        self,
        examples: DataFrame,
        folds: int,
        landmarks: int = LANDMARKS,
        max_passes: int = MAX_PASSES,
    ):
        self.folds = folds
        self.size = landmarks
        self.max_passes = max_passes
        self.shards = ExampleShards(examples)
        self.landmarks = [
            sample_landmarks(examples.filter(col("fold") != fold), landmarks)
            for fold in range(folds)
        ]
        self.probes = sample_features(
            examples, curves.probe_count(self.shards.rows), "probes"
        )
        self._fitted: list[tuple[float, float, int, bool]] = []

    def __enter__(self) -> "KernelCrossValidation":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.shards.__exit__(*exc_info)

    def __call__(
        self, points: Sequence[Mapping[str, float]]
    ) -> list[list[float | None]]:
        if not all(len(landmarks) for landmarks in self.landmarks):
            return [[None] * self.folds for _ in points]
        folds = range(self.folds)
        log_gammas = sorted({point["log_gamma"] for point in points})
        bases = [
            RadialBasis(self.landmarks[fold], 10.0**log_gamma, self.size)
            for log_gamma in log_gammas
            for fold in folds
        ]
        bases = [basis.for_many_passes() for basis in bases]
        fits = [
            Fit(
                10.0 ** point["log_c"],
                log_gammas.index(point["log_gamma"]) * self.folds + fold,
                fold,
            )
            for point in points
            for fold in folds
        ]
        models = fit_linear(
            self.shards,
            fits,
            bases,
            SQUARED_HINGE,
            self.folds,
            max_passes=self.max_passes,
        )
        for point, converged in zip(
            points, models.converged.reshape(-1, self.folds).tolist()
        ):
            self._fitted += [
                (point["log_c"], point["log_gamma"], *fold_status)
                for fold_status in enumerate(converged)
            ]
        # Order the ROC curves by basis so that each task computes each basis only once.
        model_groups = [np.flatnonzero(models.basis == basis) for basis in models.bases]
        split_points = [
            list(map(curves.splitters, models.only(group).outputs(self.probes).T))
            for group in model_groups
        ]

        def score_held_out(shard: Shard) -> Iterator[curves.Scores]:
            for group, group_splits in zip(model_groups, split_points):
                fold_mask = shard["fold"] == models.held_out[group[0]]
                labels, scores = (
                    shard["label"][fold_mask],
                    models.only(group).outputs(shard["features"][fold_mask]).T,
                )
                yield from (
                    curves.Scores(labels, *scores_and_splits)
                    for scores_and_splits in zip(scores, group_splits)
                )

        score_counts = self.shards.map(
            lambda shard: curves.tally(score_held_out(shard)), curves.TALLIES
        )
        auc_by_model = dict(
            zip(
                np.concatenate(model_groups).tolist(),
                curves.areas(score_counts, len(fits)),
            )
        )
        return [
            [auc_by_model[index * self.folds + fold] for fold in folds]
            for index in range(len(points))
        ]

    def convergence(self) -> DataFrame:
        """Return one row per point and fold fitted so far, showing whether it ``converged`` within ``max_passes``."""
        schema = "log_c double, log_gamma double, fold int, converged boolean"
        return literal_table(self.shards.table.sparkSession, self._fitted, schema)


def _kernel_minus_one(
    centre: np.ndarray, exponents: np.ndarray, features: np.ndarray
) -> np.ndarray:
    centred = features - centre
    log_kernel = (
        np.column_stack(
            [centred, np.einsum("rf,rf->r", centred, centred), np.ones(len(centred))]
        )
        @ exponents
    )
    return np.expm1(log_kernel, out=log_kernel)


def _kernel_with_intercept(
    centre: np.ndarray, exponents: np.ndarray, features: np.ndarray
) -> np.ndarray:
    terms = _kernel_minus_one(centre, exponents, features)
    terms[:, -1] = 1.0
    return terms


def _features_to_columns(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    return df.withColumns(
        {name: col("features")[index] for index, name in enumerate(feature_cols)}
    )


def _build_standardised_terms(
    df: DataFrame, scaler: ColumnScalerModel, degree: int
) -> DataFrame:
    feature_cols = scaler.getInputCols()[:-1]
    expanded = PolynomialTerms(inputCols=feature_cols, degree=degree).transform(
        scaler.transform(_features_to_columns(df, feature_cols))
    )
    return expanded.withColumn("terms", arrays.between("terms", 1))
