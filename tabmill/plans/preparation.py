"""ML preprocessing: imputation, encoding, scaling, splits and folds. Fitted stages are saved for reuse on new data."""

import math
from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tabmill.features.encoders import (
    ExplicitOrdinalEncoder,
    OneHotEncoder,
    OrdinalEncoder,
    build_one_hot_columns,
)
from tabmill.features.imputers import ColumnImputer, MissingIndicator
from tabmill.features.passengers import (
    FEATURES,
    SCALED_FEATURES,
    PassengerCodes,
    passenger_preparation,
)
from tabmill.features.polynomials import PolynomialTerms
from tabmill.features.scalers import ColumnScaler, RowNormalizer
from tabmill.functions import arrays
from tabmill.functions.missing import is_finite
from tabmill.operators import gaps, splits
from tabmill.operators.joins import union_tables
from tabmill.operators.profiling import table_info
from tabmill.plans.inputs import PREPARED_FEATURES, SEED
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import literal_table, read_table

NUMERIC_COLUMNS = ["age", "fare", "sibsp"]
INCOME_ORDER = ["low", "medium", "high"]
PASSENGER_CATEGORIES = {
    "pclass": (1, 2, 3),
    "sex": ("female", "male"),
    "embarked": ("K", "N", "V"),
}


def passenger_feature_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build nine imputed, standardised features from the raw passenger table, keeping the label unchanged.

    Writes ``features``, the fitted ``preparation`` pipeline and a pre-imputation ``missing_values`` report.
    """
    outputs = Outputs(spark, out_dir)
    passengers = read_table(spark, data_dir, "passengers")
    unimputed = (
        PassengerCodes().transform(passengers).select(*SCALED_FEATURES).toDF(*FEATURES)
    )
    outputs.write("missing_values", table_info(unimputed).drop("kind"))
    pipeline_model = passenger_preparation().fit(passengers)
    outputs.save_model("preparation", pipeline_model)
    features = pipeline_model.transform(passengers).select(
        "passenger_id", "survived", *SCALED_FEATURES
    )
    return outputs.write("features", features)


def drop_sparse_columns(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    min_fraction: float = 0.5,
) -> DataFrame:
    """Write the passenger table without its mostly missing columns, and report which columns were retained."""
    passengers = read_table(spark, data_dir, "passengers")
    n_rows, counts = gaps.count_non_missing(passengers)
    threshold = math.ceil(n_rows * min_fraction)
    retained_cols = (
        Outputs(spark, out_dir)
        .write("passengers", gaps.keep_dense_columns(passengers, threshold, counts))
        .columns
    )
    positions = {name: position for position, name in enumerate(retained_cols)}
    report = [
        (name, count, threshold, name in positions, positions.get(name))
        for name, count in counts.items()
    ]
    schema = "column_name string, n_filled long, threshold long, kept boolean, new_position int"
    return literal_table(spark, report, schema)


def simple_imputation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare constant (999), mean, median and mode imputation of passenger age, fare and sibling count."""
    imputers = {
        strategy: ColumnImputer(
            inputCols=NUMERIC_COLUMNS, strategy=strategy, fillValue=999.0
        )
        for strategy in ("constant", "mean", "median", "mode")
    }
    return _compare_stages(data_dir, Outputs(spark, out_dir), imputers, "strategy")


def column_scalers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare standard, min-max and max-abs scaling of passenger age, fare and sibling count."""
    methods = ("standard", "minmax", "maxabs")
    scalers = {
        method: ColumnScaler(inputCols=NUMERIC_COLUMNS, method=method)
        for method in methods
    }
    return _compare_stages(data_dir, Outputs(spark, out_dir), scalers, "scaler")


def missing_indicator(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flag each passenger's missing values, also treating empty strings and an age or fare of 0 as missing."""
    sentinels = {"sex": "", "age": 0, "fare": 0, "cabin": "", "embarked": ""}
    passengers = gaps.replace_sentinels_with_nulls(
        read_table(spark, data_dir, "passengers"), sentinels
    )
    input_cols = ["pclass", "sex", "age", "sibsp", "parch", "fare", "cabin", "embarked"]
    indicator = MissingIndicator(inputCols=input_cols).fit(passengers)
    Outputs(spark, out_dir).save_model("indicator", indicator)
    return indicator.transform(passengers).select(
        "passenger_id", "age", "fare", "cabin", "flag_names", "flags"
    )


def category_codes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    fail_on_unknown: bool = False,
) -> DataFrame:
    """Ordinal-encode provinces in both sorted and first-seen order, and incomes from low to high.

    Unknown income categories are counted in ``unknown_incomes``, and fail the job if ``fail_on_unknown`` is set.
    """
    outputs = Outputs(spark, out_dir)
    profiles = read_table(spark, data_dir, "passenger_profiles").select(
        "profile_id", "province", "income"
    )
    is_unknown = col("income").isNotNull() & ~col("income").isin(INCOME_ORDER)
    outputs.write(
        "unknown_incomes",
        profiles.filter(is_unknown).groupBy("income").agg(F.count("*").alias("n_rows")),
    )
    stages = [
        OrdinalEncoder(inputCols=["province"], outputCols=["province_sorted"]).fit(
            profiles
        ),
        OrdinalEncoder(
            inputCols=["province"],
            outputCols=["province_seen"],
            firstSeenBy="profile_id",
        ).fit(profiles),
        ExplicitOrdinalEncoder(
            inputCols=["income"],
            outputCols=["income_code"],
            categories=INCOME_ORDER,
            failOnUnknown=fail_on_unknown,
        ),
    ]
    encoders = PipelineModel(stages)
    outputs.save_model("encoders", encoders)
    encoded = (
        encoders.transform(profiles)
        .fillna({"province_seen": -1})
        .withColumn("income_unknown", is_unknown)
    )
    return encoded.drop("province", "income")


def one_hot_encode(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """One-hot encode each profile's province and income in sparse form, as active feature indices and names."""
    outputs = Outputs(spark, out_dir)
    profiles = read_table(spark, data_dir, "passenger_profiles").drop("payments")
    encoder = OneHotEncoder(inputCols=["province", "income"]).fit(profiles)
    outputs.save_model("encoder", encoder)
    outputs.write("flag_names", encoder.flag_names())
    return encoder.transform(profiles).select(
        "profile_id", "width", "hot_positions", "hot_names"
    )


def one_hot_columns(
    spark: SparkSession,
    data_dir: str,
    categories: Mapping[str, Sequence[object] | None] = PASSENGER_CATEGORIES,
) -> DataFrame:
    """Return a wide table with a named 0/1 column per category. Categories given as None are inferred from the data."""
    passengers = read_table(spark, data_dir, "passengers")
    return passengers.select(
        "passenger_id", "survived", *build_one_hot_columns(passengers, categories)
    )


def row_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the norm and unit vector of every finite image embedding, for use in distance-based models."""
    embeddings = read_table(spark, data_dir, "digit_images").filter(
        arrays.all_finite("embedding")
    )
    normalized = RowNormalizer(
        inputCols=["embedding"], outputCols=["unit_vector"]
    ).transform(embeddings)
    return normalized.select(
        "image_id", arrays.norm("embedding").alias("norm"), "unit_vector"
    )


def polynomial_terms(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, degree: int = 2
) -> DataFrame:
    """Expand the prepared features into polynomial terms up to ``degree``, writing their names to ``term_names``."""
    expansion = PolynomialTerms(inputCols=PREPARED_FEATURES, degree=degree)
    term_names = literal_table(
        spark, enumerate(expansion.term_names()), "position int, term_name string"
    )
    Outputs(spark, out_dir).write("term_names", term_names)
    prepared = read_table(spark, data_dir, "prepared_passengers").filter(
        is_finite(*PREPARED_FEATURES)
    )
    return expansion.transform(prepared).select("passenger_id", "survived", "terms")


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_fraction: float = 0.2,
    sample_fraction: float = 0.1,
    seed: int = SEED,
) -> DataFrame:
    """Draw a test set and an independent sample, both of exact size. Each split is written to its own directory."""
    prepared = read_table(spark, data_dir, "prepared_passengers")
    is_sampled = splits.in_sample(
        prepared, "passenger_id", sample_fraction, f"in_sample:{seed}"
    )
    split_df = splits.with_holdout(
        prepared, "passenger_id", test_fraction, seed
    ).withColumn("in_sample", is_sampled)
    stored = Outputs(spark, out_dir).write("passengers", split_df, split_by="split")
    n_rows = prepared.count()
    return stored.select(
        "passenger_id",
        "survived",
        "split",
        "in_sample",
        lit(math.ceil(splits.exact_fraction_of(n_rows, test_fraction)))
        .cast("long")
        .alias("n_test"),
        lit(math.floor(splits.exact_fraction_of(n_rows, sample_fraction)))
        .cast("long")
        .alias("n_sample"),
    )


def fold_assignment(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign each row a fold for contiguous 5-fold, stratified 3-fold and shuffled 5-fold cross-validation."""
    df = read_table(spark, data_dir, "prepared_passengers").select(
        "passenger_id", "survived"
    )
    df = splits.with_folds(df, "passenger_id", 5, name="plain_fold")
    df = splits.with_folds(
        df, "passenger_id", 3, stratify="survived", name="stratified_fold"
    )
    return splits.with_folds(
        df.drop("survived"), "passenger_id", 5, seed=seed, name="shuffled_fold"
    )


def _compare_stages(
    data_dir: str, outputs: Outputs, stages: dict[str, Estimator], stage_col: str
) -> DataFrame:
    numeric_cols = [col(name).cast("double") for name in NUMERIC_COLUMNS]
    passengers = read_table(outputs.spark, data_dir, "passengers").select(
        "passenger_id", *numeric_cols
    )
    models = {name: stage.fit(passengers) for name, stage in stages.items()}
    for name, model in models.items():
        outputs.save_model(name, model)
    variants = union_tables(
        {name: model.transform(passengers) for name, model in models.items()}, stage_col
    )
    return variants.select("passenger_id", stage_col, *NUMERIC_COLUMNS)
