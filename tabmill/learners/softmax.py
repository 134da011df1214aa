"""Softmax regression over a fixed range of classes, stored as a table of weights."""

import dataclasses

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, col, lit

from tabmill.functions import arrays
from tabmill.learners import mllib
from tabmill.sources.tables import literal_table


@dataclasses.dataclass(frozen=True)
class SoftmaxLayer:
    """A fitted softmax over the classes ``0 .. size - 1``. ``model`` is None if there were no training rows."""

    size: int
    model: mllib.ClassifierModel | None

    def transform(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities`` (0 for unseen classes), the ``predicted`` class (lowest on ties) and ``confidence``."""
        if self.model is None:
            scored = df.withColumn(
                "probabilities", arrays.full(self.size, 1 / self.size)
            )
        else:
            prob_by_label = {
                label: col("probabilities")[index]
                for index, label in enumerate(self.model.classes)
            }
            probabilities = array(
                *[prob_by_label.get(label, lit(0.0)) for label in range(self.size)]
            )
            scored = (
                self.model.transform(df)
                .withColumn("probabilities", probabilities)
                .drop("prediction", "score")
            )
        prediction_cols = {
            "confidence": array_max("probabilities"),
            "predicted": arrays.argmax("probabilities"),
        }
        return scored.withColumns(prediction_cols)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return one row per class seen in training, with its ``intercept`` and ``weights``."""
        classes = [int(label) for label in self.model.classes] if self.model else []
        intercepts, weights = [0.0], [[]]
        if len(classes) > 1:
            (fitted,) = self.model.fitted
            intercepts = fitted.interceptVector.toArray().tolist()
            weights = fitted.coefficientMatrix.toArray().tolist()
        schema = "label int, intercept double, weights array<double>"
        return literal_table(spark, zip(classes, intercepts, weights), schema)


def fit_softmax(examples: DataFrame, n_classes: int, c: float = 1.0) -> SoftmaxLayer:
    """Fit softmax regression, minimising ``c`` times the total cross-entropy plus half the sum of squared weights."""
    return SoftmaxLayer(
        n_classes,
        None if examples.isEmpty() else mllib.logistic(c, "multinomial").fit(examples),
    )
