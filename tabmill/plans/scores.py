"""Evaluating external models from their logged probabilities."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc_nulls_last, max_by, when

from tabmill.functions.missing import count_non_null, row_mean, row_sum
from tabmill.operators import metrics
from tabmill.operators.aggregates import crosstab
from tabmill.operators.joins import merge, union_tables
from tabmill.operators.ordering import with_position
from tabmill.scratch import materialize
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tabmill.streaming.model_metrics import ModelMetricsSink
from tabmill.streaming.runner import replay_as_stream

MODELS = ("amber", "birch", "cedar", "dune")
BAND_EDGES = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8)


def model_score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact accuracy, log loss, MSE and ROC AUC per model, stage and fold, against an all-zero baseline."""
    survived = col("survived")
    probability = col("probability")
    row_metrics = {
        "accuracy": metrics.predicted_class(probability) == survived,
        "log_loss": metrics.binary_row_log_loss(survived, probability),
        "mse": (probability - survived) * (probability - survived),
        "zero_accuracy": survived == 0,
    }
    keys = ["model_name", "stage", "fold"]
    return metrics.roc_auc(
        _usable_scores(spark, data_dir), survived, probability, keys, row_metrics
    ).select(
        *keys,
        (col("n_positive") + col("n_negative")).alias("n_scores"),
        "accuracy",
        "log_loss",
        "mse",
        "auc",
        "zero_accuracy",
        when(col("auc").isNotNull(), metrics.CONSTANT_SCORE_AUC).alias("zero_auc"),
    )


def approx_score_auc(
    spark: SparkSession, data_dir: str, tolerance: float = 0.002
) -> DataFrame:
    """Approximate ROC AUC per model and stage within a guaranteed tolerance, using a histogram to avoid a sort."""
    scores = _usable_scores(spark, data_dir)
    return metrics.approximate_roc_auc(
        scores, "survived", "probability", ["model_name", "stage"], tolerance
    )


def score_bands(
    spark: SparkSession, data_dir: str, edges: tuple[float, ...] = BAND_EDGES
) -> DataFrame:
    """Count labels per model, stage and probability band, to check calibration."""
    scores = _usable_scores(spark, data_dir)
    return metrics.count_labels_by_band(
        scores, "survived", "probability", ["model_name", "stage"], edges
    )


def fold_ensemble_ranking(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Rank the models by pooled out-of-fold ROC AUC, and evaluate each fold-averaged ensemble on the test set.

    Test scores never affect the ranking. Their averages are written to ``test_probabilities``.
    """
    scores = materialize(_usable_scores(spark, data_dir))
    oof_scores = scores.filter(col("stage") == "valid")
    ensemble_scores = (
        scores.filter(col("stage") == "test")
        .groupBy("model_name", "passenger_id", "survived")
        .agg(F.round(avg("probability"), 8).alias("probability"))
    )
    ensemble_scores = Outputs(spark, out_dir).write(
        "test_probabilities", ensemble_scores
    )
    scoped_scores = union_tables(
        {
            "fold": oof_scores,
            "pooled": oof_scores.drop("fold"),
            "ensemble": ensemble_scores,
        },
        "scope",
    )
    aucs = metrics.roc_auc(
        scoped_scores, "survived", "probability", ["model_name", "scope", "fold"]
    )

    def when_scope(scope: str, value: Column) -> Column:
        return when(col("scope") == scope, value)

    all_models = union_tables([aucs, scores.select("model_name").distinct()])
    model_metrics = all_models.groupBy("model_name").agg(
        F.max(when_scope("pooled", col("auc"))).alias("pooled_auc"),
        avg(when_scope("fold", col("auc"))).alias("mean_fold_auc"),
        F.sum(
            when_scope("ensemble", col("n_positive") + col("n_negative")).otherwise(0)
        ).alias("n_test"),
        F.max(when_scope("ensemble", col("auc"))).alias("ensemble_auc"),
    )
    ranked = with_position(
        model_metrics, [desc_nulls_last("pooled_auc"), "model_name"], name="model_rank"
    )
    return ranked.withColumn("model_rank", (col("model_rank") + 1).cast("int"))


def model_score_matrix(
    spark: SparkSession, data_dir: str, models: tuple[str, ...] = MODELS
) -> DataFrame:
    """Pivot each passenger's latest validation scores into one column per model, adding their sum and mean."""
    scores = read_table(spark, data_dir, "logged_scores")
    oof_scores = scores.filter(
        (col("stage") == "valid") & col("probability").between(0, 1)
    )
    latest_score = max_by("probability", "score_id")
    wide = crosstab(
        oof_scores,
        ["passenger_id"],
        "model_name",
        {name: name for name in models},
        latest_score,
    )
    return wide.withColumns(
        {
            "n_models": count_non_null(models),
            "row_sum": row_sum(models),
            "row_mean": row_mean(models),
        }
    )


def stream_model_metrics(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the score log as a stream, with a restart midway, into stored confusion counts and log loss."""
    outputs = Outputs(spark, out_dir)
    sink = ModelMetricsSink(outputs, _read_outcomes(spark, data_dir))
    replay_as_stream(
        read_table(spark, data_dir, "logged_scores"), "score_id", outputs, sink.consume
    )
    return sink.read()


def _read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    prepared = read_table(spark, data_dir, "prepared_passengers")
    return prepared.filter(col("survived").isin(0, 1)).select(
        "passenger_id", "survived"
    )


def _usable_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated scores in [0, 1] for known passengers, joined to their labels."""
    scores = read_table(spark, data_dir, "logged_scores").filter(
        col("probability").between(0, 1)
    )
    # Deduplicate after the join, so that detecting skewed join keys reads one column instead of shuffling the log.
    return (
        merge(
            scores, _read_outcomes(spark, data_dir), ["passenger_id"], nulls_match=False
        )
        .distinct()
        .drop("score_id")
    )
