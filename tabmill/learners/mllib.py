"""Learner wrappers for MLlib estimators, with scikit-learn-style hyperparameters."""

import dataclasses
from collections.abc import Callable

from pyspark.ml import Estimator, Transformer
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.feature import DCT, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressor,
    GBTRegressor,
    LinearRegression,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, get, lit, try_divide, var_pop

from tabmill.functions import arrays
from tabmill.functions.columns import col
from tabmill.learners.base import UntrainedModel, class_counts
from tabmill.scratch import get_scratch_dir
from tabmill.session import run_concurrently

MAX_TREE_DEPTH = 30
# Default maximum number of bins per feature for tree models.
BINS = 128
_CONVERGENCE_TOLERANCE = 1e-6
_VECTOR_COL = "_vector"


@dataclasses.dataclass(frozen=True)
class RegressorModel:
    """A fitted MLlib regressor."""

    fitted: Transformer

    def transform(self, df: DataFrame) -> DataFrame:
        return self.fitted.transform(_with_vector(df)).drop(_VECTOR_COL)


@dataclasses.dataclass(frozen=True)
class Regressor:
    """A learner that wraps an MLlib regressor."""

    estimator: Estimator

    def fit(self, examples: DataFrame) -> RegressorModel:
        return RegressorModel(_fit(self.estimator, examples, F.col("label")))


@dataclasses.dataclass(frozen=True)
class ClassifierModel:
    """A fitted MLlib classifier.

    ``fitted`` holds a single model, one model per class (one-vs-rest), or none if there is only one class.
    """

    classes: list[float]
    fitted: list[Transformer]

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``prediction``, ``score`` and ``probabilities`` (in the order of ``classes``)."""
        prob_cols = [f"_chances{index}" for index in range(len(self.fitted))]
        scored_df = _with_vector(df)
        for name, model in zip(prob_cols, self.fitted):
            output_params = {
                model.probabilityCol: name,
                model.predictionCol: "",
                model.rawPredictionCol: "",
            }
            scored_df = model.transform(scored_df, output_params)
        if len(prob_cols) == 1:
            probs = vector_to_array(prob_cols[0])
        else:
            class_scores = [vector_to_array(name)[1] for name in prob_cols] or [
                lit(1.0)
            ]
            probs = array(
                *[try_divide(score, sum(class_scores)) for score in class_scores]
            )
        return add_prediction_columns(
            scored_df.withColumn("probabilities", probs), self.classes
        ).drop(_VECTOR_COL, *prob_cols)


@dataclasses.dataclass(frozen=True)
class Classifier:
    """A learner that wraps a probabilistic MLlib classifier.

    ``estimator`` is a factory that takes the training row count. If ``binary_only`` is set and there are more than
    two classes, the classifier is fitted one-vs-rest.
    """

    estimator: Callable[[int], Estimator]
    binary_only: bool = False

    def fit(self, examples: DataFrame) -> ClassifierModel | UntrainedModel:
        counts = class_counts(examples)
        if not counts:
            return UntrainedModel()
        classes = list(counts)
        estimator = self.estimator(sum(counts.values()))
        label_index = arrays.position_of(lit(classes), F.col("label").cast("double"))
        if len(classes) == 1:
            targets = []
        elif self.binary_only and len(classes) > 2:
            targets = [
                label_index == class_index for class_index in range(len(classes))
            ]
        else:
            targets = [label_index]
        models = run_concurrently(
            examples.sparkSession,
            lambda target: _fit(estimator, examples, target),
            targets,
        )
        return ClassifierModel(classes, models)


def add_prediction_columns(df: DataFrame, classes: list[float]) -> DataFrame:
    """Add ``prediction`` and ``score`` columns derived from the class ``probabilities``."""
    output_cols = {
        "prediction": get(lit(classes), arrays.argmax("probabilities")),
        "score": arrays.element("probabilities", -1) if classes != [0.0] else lit(0.0),
    }
    return df.withColumns(output_cols)


def logistic_estimator(
    c: float, num_rows: int, family: str = "auto"
) -> LogisticRegression:
    """Create an estimator that minimizes ``c * sum(log loss) + 0.5 * ||w||^2`` on unstandardized features."""
    return LogisticRegression(
        regParam=1 / (c * num_rows),
        standardization=False,
        family=family,
        maxIter=500,
        tol=1e-10,
    )


def logistic_input_stages(
    c: float, train_df: DataFrame, cols: list[str]
) -> list[Transformer]:
    """Build the pipeline stages that assemble ``cols`` into ``features`` for a ``logistic_estimator``.

    MLlib divides each feature by its standard deviation, which inflates the penalty on near-constant features and
    stalls the solver before it reaches the optimum. If such a feature is present, an orthonormal rotation (DCT) mixes
    it with the others. This preserves the objective and the probabilities, but the model's coefficients then refer to
    the rotated features.
    """
    sums_of_squares = train_df.agg(
        *[var_pop(col(name)) * count("*") for name in cols]
    ).first()
    if any(total and c * total < 1 for total in sums_of_squares):
        return [
            VectorAssembler(inputCols=cols, outputCol=_VECTOR_COL),
            DCT(inputCol=_VECTOR_COL, outputCol="features"),
        ]
    return [VectorAssembler(inputCols=cols, outputCol="features")]


def converged(model: Transformer) -> Transformer:
    """Return the model, raising if a logistic regression reached ``maxIter`` with its loss still decreasing."""
    if (
        isinstance(model, LogisticRegressionModel)
        and model.summary.totalIterations >= model.getMaxIter()
    ):
        *_, previous_loss, final_loss = model.summary.objectiveHistory
        if previous_loss - final_loss > _CONVERGENCE_TOLERANCE * max(
            previous_loss, 1.0
        ):
            raise RuntimeError(
                "The logistic model did not converge; scale its features or lower c."
            )
    return model


def logistic(c: float = 1.0, family: str = "auto") -> Classifier:
    """Create an L2-regularized logistic regression learner, multinomial if there are more than two classes."""
    return Classifier(lambda num_rows: logistic_estimator(c, num_rows, family))


def tree_classifier(
    max_depth: int = MAX_TREE_DEPTH, bins: int = BINS, seed: int = 0
) -> Classifier:
    """Create an unpruned decision tree classifier using Gini impurity."""
    return Classifier(
        lambda _: DecisionTreeClassifier(maxDepth=max_depth, maxBins=bins, seed=seed)
    )


def forest_classifier(
    num_trees: int = 100,
    max_depth: int = MAX_TREE_DEPTH,
    bins: int = BINS,
    seed: int = 0,
) -> Classifier:
    """Create a random forest classifier using Gini impurity and ``sqrt(num_features)`` features per split."""
    return Classifier(
        lambda _: RandomForestClassifier(
            numTrees=num_trees, maxDepth=max_depth, maxBins=bins, seed=seed
        )
    )


def boosted_classifier(
    num_trees: int = 100, max_depth: int = 3, bins: int = BINS, seed: int = 0
) -> Classifier:
    """Create a gradient-boosted tree classifier using log loss."""
    return Classifier(
        lambda _: GBTClassifier(
            maxIter=num_trees, maxDepth=max_depth, maxBins=bins, seed=seed
        ),
        True,
    )


def least_squares() -> Regressor:
    """Create an unregularized linear regression learner with an intercept."""
    return Regressor(LinearRegression(solver="normal"))


def tree_regressor(
    max_depth: int = MAX_TREE_DEPTH, bins: int = BINS, seed: int = 0
) -> Regressor:
    """Create an unpruned decision tree regressor using variance reduction."""
    return Regressor(DecisionTreeRegressor(maxDepth=max_depth, maxBins=bins, seed=seed))


def forest_regressor(
    num_trees: int = 100,
    max_depth: int = MAX_TREE_DEPTH,
    bins: int = BINS,
    seed: int = 0,
) -> Regressor:
    """Create a random forest regressor that considers all features at each split."""
    return Regressor(
        RandomForestRegressor(
            numTrees=num_trees,
            maxDepth=max_depth,
            maxBins=bins,
            featureSubsetStrategy="all",
            seed=seed,
        )
    )


def boosted_regressor(
    num_trees: int = 100, max_depth: int = 3, bins: int = BINS, seed: int = 0
) -> Regressor:
    """Create a gradient-boosted tree regressor using squared error loss."""
    return Regressor(
        GBTRegressor(maxIter=num_trees, maxDepth=max_depth, maxBins=bins, seed=seed)
    )


def _with_vector(df: DataFrame) -> DataFrame:
    return df.withColumn(
        _VECTOR_COL, array_to_vector(F.col("features").cast("array<double>"))
    )


def _fit(estimator: Estimator, examples: DataFrame, target: Column) -> Transformer:
    # MLlib's iterative estimators only truncate their lineage if the SparkContext has a checkpoint directory.
    get_scratch_dir(examples.sparkSession)
    weight_cols = (
        [estimator.getWeightCol()]
        if estimator.hasParam("weightCol") and estimator.isSet("weightCol")
        else []
    )
    train_df = _with_vector(examples).select(
        _VECTOR_COL, target.cast("double").alias("label"), *weight_cols
    )
    return converged(estimator.fit(train_df, {estimator.featuresCol: _VECTOR_COL}))
