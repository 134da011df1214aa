"""Polynomial feature expansion."""

import functools
import itertools
import operator

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, lit

from tabmill.features.base import ColumnStage, param
from tabmill.functions.columns import col


class PolynomialTerms(Transformer, ColumnStage):
    """Adds a ``terms`` array of all polynomial terms up to ``degree``, ordered as ``1, a, b, a*a, a*b, b*b``."""

    degree = param("degree", "the most factors in a term")
    defaults = {"degree": 2}

    def term_names(self) -> list[str]:
        """Return the term names in the same order as the ``terms`` array."""
        return ["*".join(factors) or "1" for factors in self._factors()]

    def _factors(self) -> list[tuple[str, ...]]:
        degrees = range(self.getOrDefault(self.degree) + 1)
        return [
            term
            for deg in degrees
            for term in itertools.combinations_with_replacement(
                self.getInputCols(), deg
            )
        ]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        terms = [
            functools.reduce(operator.mul, map(col, factors), lit(1.0))
            for factors in self._factors()
        ]
        return dataset.withColumn("terms", array(*terms))
