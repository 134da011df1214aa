"""Ordinal and one-hot encoders for categorical columns.

Strings are matched exactly and sorted by code point. Fitted vocabularies are DataFrames rather than Python lists, so
cardinality is unbounded; a vocabulary is broadcast only when it is small.
"""

import itertools
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    asc,
    asc_nulls_last,
    coalesce,
    lit,
    raise_error,
    when,
)

from tabmill.features.base import ColumnStage, StageWriter, param
from tabmill.functions.columns import col, deduplicate_names
from tabmill.functions.logic import recode
from tabmill.functions.text import concat_as_string
from tabmill.operators.joins import lookup_join, union_tables
from tabmill.operators.ordering import with_position
from tabmill.scratch import materialize

NULL_CATEGORY = "<null>"
MAX_FLAG_COLUMNS = 1_000


class _VocabularyWriter(StageWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        for index, vocabulary in enumerate(self.instance.vocabularies):
            vocabulary.write.parquet(f"{path}/vocabulary{index}")


class _VocabularyReader(DefaultParamsReader):
    def load(self, path: str) -> "VocabularyModel":
        model = super().load(path)
        vocab_paths = [
            f"{path}/vocabulary{index}" for index in range(len(model.getInputCols()))
        ]
        model.vocabularies = [
            self.sparkSession.read.parquet(vocab_path) for vocab_path in vocab_paths
        ]
        return model


class VocabularyModel(Model, ColumnStage):
    """A model with one ``(category, code)`` lookup table per input column."""

    def __init__(self, vocabularies: list[DataFrame] | None = None, **params: object):
        super().__init__(**params)
        self.vocabularies = vocabularies or []

    def write(self) -> _VocabularyWriter:
        return _VocabularyWriter(self)

    @classmethod
    def read(cls) -> _VocabularyReader:
        return _VocabularyReader(cls)

    def _with_codes(self, dataset: DataFrame, output_cols: list[str]) -> DataFrame:
        for input_col, output_col, vocabulary in zip(
            self.getInputCols(), output_cols, self.vocabularies
        ):
            lookup_df = vocabulary.select(
                F.col("category").alias(input_col), F.col("code").alias("_code")
            )
            dataset = (
                lookup_join(dataset, lookup_df, [input_col])
                .withColumn(output_col, F.col("_code"))
                .drop("_code")
            )
        return dataset


class OrdinalEncoderModel(VocabularyModel):
    """Maps categories to ordinal codes. Nulls and unseen categories map to null."""

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self._with_codes(dataset, self.output_names())


class OrdinalEncoder(Estimator, ColumnStage):
    """Indexes each column's categories from 0, in sorted order or by first occurrence if ``firstSeenBy`` is set."""

    firstSeenBy = param(
        "firstSeenBy",
        "the column whose lowest value marks a category's first appearance",
    )

    def _fit(self, dataset: DataFrame) -> OrdinalEncoderModel:
        order_col = (
            self.getOrDefault(self.firstSeenBy)
            if self.isDefined(self.firstSeenBy)
            else None
        )
        vocabularies = [
            _build_vocabulary(dataset.filter(col(name).isNotNull()), name, order_col)
            for name in self.getInputCols()
        ]
        return OrdinalEncoderModel(vocabularies, **self.column_params())


class ExplicitOrdinalEncoder(Transformer, ColumnStage):
    """Encodes categories by their index in a user-supplied list, such as low, medium, high."""

    categories = param("categories", "the categories in the order of their codes")
    failOnUnknown = param(
        "failOnUnknown",
        "whether an unlisted value stops the job instead of giving null",
    )
    defaults = {"failOnUnknown": False}

    def _transform(self, dataset: DataFrame) -> DataFrame:
        codes = {
            category: code
            for code, category in enumerate(self.getOrDefault(self.categories))
        }
        encoded = {}
        for input_col, output_col in zip(self.getInputCols(), self.output_names()):
            encoded[output_col] = recode(input_col, codes)
            if self.getOrDefault(self.failOnUnknown):
                error_expr = raise_error(
                    concat_as_string(
                        f"Unknown category in {input_col}: ", col(input_col)
                    )
                )
                encoded[output_col] = coalesce(
                    encoded[output_col], when(col(input_col).isNotNull(), error_expr)
                )
        return dataset.withColumns(encoded)


class OneHotEncoderModel(VocabularyModel):
    """Adds a sparse one-hot encoding: ``width`` (the number of indicators), ``hot_positions`` and ``hot_names``.

    Categories not seen during fitting set no indicator.
    """

    sizes = param("sizes", "the number of flags of each column")

    def flag_names(self) -> DataFrame:
        """Return the ``position`` and ``flag_name`` of every indicator."""
        name_dfs = [
            vocabulary.select(
                F.col("code") + offset, _one_hot_name(name, "category")
            ).toDF("position", "flag_name")
            for name, offset, vocabulary in zip(
                self.getInputCols(), self._starts(), self.vocabularies
            )
        ]
        return union_tables(name_dfs)

    def with_flag_columns(self, dataset: DataFrame) -> DataFrame:
        """Add the dense encoding, one named 0/1 column per indicator. Raise if that exceeds ``MAX_FLAG_COLUMNS``."""
        if sum(self.getOrDefault(self.sizes)) > MAX_FLAG_COLUMNS:
            raise ValueError(
                f"More than {MAX_FLAG_COLUMNS} flags: use transform() for the sparse form."
            )
        indicators = {
            name: array_contains("hot_positions", position).cast("int")
            for position, name in sorted(self.flag_names().collect())
        }
        return (
            self.transform(dataset)
            .withColumns(indicators)
            .drop("width", "hot_positions", "hot_names")
        )

    def _starts(self) -> list[int]:
        return [0, *itertools.accumulate(self.getOrDefault(self.sizes))]

    def _transform(self, dataset: DataFrame) -> DataFrame:
        input_cols = self.getInputCols()
        offsets = self._starts()
        code_cols = [f"_code{index}" for index in range(len(input_cols))]
        positions = [F.col(code) + offset for code, offset in zip(code_cols, offsets)]
        names = [
            when(F.col(code).isNotNull(), _one_hot_name(name, name))
            for code, name in zip(code_cols, input_cols)
        ]
        sparse_cols = {
            "width": lit(offsets[-1]),
            "hot_positions": array_compact(array(*positions)),
            "hot_names": array_compact(array(*names)),
        }
        return (
            self._with_codes(dataset, code_cols)
            .withColumns(sparse_cols)
            .drop(*code_cols)
        )


class OneHotEncoder(Estimator, ColumnStage):
    """Fits one indicator per category, sorted with nulls last. No category is dropped."""

    def _fit(self, dataset: DataFrame) -> OneHotEncoderModel:
        vocabularies = [
            _build_vocabulary(dataset, name) for name in self.getInputCols()
        ]
        sizes = [vocabulary.count() for vocabulary in vocabularies]
        return OneHotEncoderModel(
            vocabularies, sizes=sizes, inputCols=self.getInputCols()
        )


def get_sorted_categories(dataset: DataFrame, name: str) -> list[object]:
    """Return a column's distinct non-null values in ascending order. Raise if there are over ``MAX_FLAG_COLUMNS``."""
    categories_df = dataset.select(col(name).alias("category")).dropna().distinct()
    rows = categories_df.orderBy("category").take(MAX_FLAG_COLUMNS + 1)
    if len(rows) > MAX_FLAG_COLUMNS:
        raise ValueError(
            f"{name} has more than {MAX_FLAG_COLUMNS} categories: use OneHotEncoder's sparse form."
        )
    return [category for (category,) in rows]


def build_one_hot_columns(
    dataset: DataFrame, categories: Mapping[str, Sequence[object] | None]
) -> list[Column]:
    """Build a 0/1 indicator per category of each column, inferring categories from the data where the list is None.

    Indicators are named ``column_category``, with the category lowercased and a numeric suffix added on collision.
    Nulls and unlisted values set no indicator.
    """
    pairs = [
        (name, category)
        for name, values in categories.items()
        for category in (
            get_sorted_categories(dataset, name) if values is None else values
        )
    ]
    aliases = deduplicate_names(
        f"{name}_{str(category).lower()}" for name, category in pairs
    )
    return [
        col(name).eqNullSafe(category).cast("int").alias(alias)
        for (name, category), alias in zip(pairs, aliases)
    ]


def _one_hot_name(column_name: str, category_col: str) -> Column:
    return concat_as_string(
        f"{column_name}_",
        coalesce(col(category_col).cast("string"), lit(NULL_CATEGORY)),
    )


def _build_vocabulary(
    dataset: DataFrame, name: str, first_seen_by: str | None = None
) -> DataFrame:
    category = col(name).alias("category")
    if first_seen_by:
        categories_df = dataset.groupBy(category).agg(
            F.min(col(first_seen_by)).alias("first")
        )
        order = asc("first")
    else:
        categories_df = dataset.select(category).distinct()
        order = asc_nulls_last("category")
    indexed_df = with_position(categories_df, [order])
    return materialize(
        indexed_df.select("category", F.col("pos").cast("int").alias("code"))
    )
