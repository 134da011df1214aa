"""Toy classification and regression problems with one or two features, for comparing model behaviour."""

import functools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_remove,
    col,
    count,
    count_if,
    explode,
    least,
    lit,
    sequence,
    size,
    struct,
    when,
)

from tabmill.functions import arrays
from tabmill.functions.missing import is_finite, nan_to_null
from tabmill.learners import mllib
from tabmill.learners.bayes import GaussianBayes
from tabmill.learners.neighbours import NearestNeighbours, farthest, majority
from tabmill.learners.radius import count_within_radius
from tabmill.learners.ridge import fit_linear_by_group
from tabmill.learners.softmax import fit_softmax
from tabmill.learners.svm import (
    SupportVectorClassifier,
    SupportVectorRegressor,
    compute_default_gamma,
)
from tabmill.learners.trees.grid import Grid, GridCountClassifier
from tabmill.operators import metrics
from tabmill.operators.joins import union_tables, run_and_union
from tabmill.operators.selection import flag_best
from tabmill.scratch import materialize
from tabmill.session import run_concurrently
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import literal_table, read_table
from tabmill.tuning.atlas import build_mesh_grid, predict_over_mesh

CLASSIFICATION_PROBLEMS = ("petals", "xor", "circles")
CURVE_DEGREES = {"linear": 1, "quartic": 3}
CLASSES = (0, 1, 2)
MESH_STEPS = 50
CURVE_RANGE = (0.0, 120.0)

_REGIONS_SCHEMA = (
    "problem string, model string, i int, j int, x1 double, x2 double, "
    "n_train long, predicted int, train_accuracy double"
)
_CURVES_SCHEMA = "problem string, model string, i int, x1 double, n_train long, predicted double, train_r2 double"


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares line to each regression problem and report its mean squared error."""
    points_df = read_table(spark, data_dir, "sample_points")
    train_df = points_df.filter(
        col("problem").isin(*CURVE_DEGREES) & is_finite("x1", "outcome")
    )
    return fit_linear_by_group(train_df, ["problem"], "x1", "outcome")


def logistic_regression_fit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit L2-regularized softmax regression on ``petals``, write its ``weights`` and return class probabilities."""
    petals_df = _read_problem_points(spark, data_dir, "petals", ["x1", "x2"])
    classifier = fit_softmax(
        petals_df.filter(col("label").isin(*CLASSES)), len(CLASSES)
    )
    Outputs(spark, out_dir).write("weights", classifier.as_table(spark))
    scored_df = classifier.transform(
        petals_df.filter(lit(classifier.model is not None))
    )
    return scored_df.select(
        col("key").alias("point_id"), "probabilities", "confidence", "predicted"
    )


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Classify each unlabelled point by majority vote of its exact ``k`` nearest neighbours in the same problem."""
    knn_df = _find_neighbours(
        spark,
        data_dir,
        CLASSIFICATION_PROBLEMS,
        ["x1", "x2"],
        col("label").isin(*CLASSES),
        k,
    )
    return knn_df.withColumn("winner", majority(col("neighbours.label"))).select(
        "point_id",
        "problem",
        col("winner.label").cast("int").alias("predicted"),
        "winner.votes",
        farthest(col("neighbours")).alias("radius"),
    )


def radius_knn_classify(
    spark: SparkSession, data_dir: str, radius: float = 0.125
) -> DataFrame:
    """Classify each unlabelled point by majority vote of the same problem's labelled points within ``radius``."""

    def count_votes(problem: str) -> DataFrame:
        df = _read_problem_points(spark, data_dir, problem, ["x1", "x2"])
        return count_within_radius(
            df.filter(col("label").isin(*CLASSES)),
            df.filter("label is null"),
            CLASSES,
            radius,
        )

    counts_df = run_and_union(
        spark,
        count_votes,
        {problem: problem for problem in CLASSIFICATION_PROBLEMS},
        "problem",
    )
    max_votes = array_max("counts")
    return counts_df.select(
        col("key").alias("point_id"),
        "problem",
        sum(col("counts")[label] for label in CLASSES).alias("n_neighbours"),
        when(max_votes > 0, arrays.position_of("counts", max_votes)).alias("predicted"),
        max_votes.alias("votes"),
    )


def knn_leave_one_out(
    spark: SparkSession, data_dir: str, largest_k: int = 20
) -> DataFrame:
    """Select the best k for each problem by leave-one-out cross-validation, reusing one neighbour search for all k."""

    def find_knn(problem: str) -> DataFrame:
        df = _read_problem_points(spark, data_dir, problem, ["x1", "x2"]).filter(
            col("label").isin(*CLASSES)
        )
        return df.drop("features").join(
            NearestNeighbours(largest_k + 1).fit(df).neighbours(df), "key"
        )

    knn_df = run_and_union(
        spark,
        find_knn,
        {problem: problem for problem in CLASSIFICATION_PROBLEMS},
        "problem",
    )
    neighbour_labels = F.filter(
        "neighbours", lambda neighbour: neighbour["key"] != col("key")
    )["label"]
    cv_df = knn_df.filter(size("neighbours") > 1).select(
        "problem", "label", neighbour_labels.alias("others")
    )
    cv_df = cv_df.withColumn("k", explode(sequence(lit(1), lit(largest_k))))
    top_k_labels = F.slice("others", 1, col("k"))
    votes_against = [
        struct(size(array_remove(top_k_labels, float(c))), lit(c).alias("label"))
        for c in CLASSES
    ]
    is_correct = least(*votes_against)["label"] == col("label")
    scores_df = cv_df.groupBy("problem", "k").agg(
        count("*").alias("n_points"), count_if(is_correct).alias("n_correct")
    )
    scores_df = materialize(
        scores_df.withColumn("accuracy", col("n_correct") / col("n_points"))
    )
    return flag_best(scores_df, "n_correct", "k", ["problem"])


def knn_regress(
    spark: SparkSession, data_dir: str, sizes: tuple[int, ...] = (5, 20)
) -> DataFrame:
    """Predict each unlabelled point as the mean label of its exact k nearest neighbours.

    A single neighbour search is reused for every k in ``sizes``.
    """
    knn_df = _find_neighbours(
        spark, data_dir, list(CURVE_DEGREES), ["x1"], is_finite("label"), max(sizes)
    )
    top_k = F.slice("neighbours", 1, col("k"))
    return knn_df.withColumn("k", explode(lit(list(sizes)))).select(
        "point_id",
        "k",
        "problem",
        arrays.mean(top_k["label"]).alias("predicted"),
        farthest(top_k).alias("radius"),
    )


def decision_region_atlas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bins: int = mllib.BINS,
) -> DataFrame:
    """Fit eight classifiers per problem and write their predictions over a mesh grid covering its points.

    The decision tree, random forest and boosted trees discretize each feature into ``max_bins`` bins. When a problem
    has more points than 2D bins, they train on aggregated counts per bin.
    """

    def build_chart(train_df: DataFrame) -> DataFrame:
        x1 = col("features")[0]
        x2 = col("features")[1]
        bounds = train_df.agg(
            F.min(x1) - 1, F.max(x1) + 1, F.min(x2) - 1, F.max(x2) + 1
        ).first()
        bin_grid = Grid.around(train_df, max_bins)
        learners = {
            "logistic": mllib.logistic(),
            "linear_svm": SupportVectorClassifier(),
            "rbf_svm": SupportVectorClassifier(gamma=compute_default_gamma(train_df)),
            "knn": NearestNeighbours(),
            "naive_bayes": GaussianBayes(),
            "tree": GridCountClassifier(mllib.tree_classifier(bins=max_bins), bin_grid),
            "forest": GridCountClassifier(
                mllib.forest_classifier(bins=max_bins), bin_grid
            ),
            "boosted": GridCountClassifier(
                mllib.boosted_classifier(bins=max_bins), bin_grid
            ),
        }
        mesh_df = build_mesh_grid(spark, [bounds[:2], bounds[2:]], MESH_STEPS)
        scored_df = predict_over_mesh(
            learners, train_df, mesh_df, metrics.accuracy("label", "prediction")
        )
        return scored_df.select(
            "model",
            col("steps")[0],
            col("steps")[1],
            x1,
            x2,
            "n_train",
            "prediction",
            "fit",
        )

    return _build_and_write_charts(
        data_dir,
        Outputs(spark, out_dir),
        dict.fromkeys(CLASSIFICATION_PROBLEMS, build_chart),
        ["x1", "x2"],
        _REGIONS_SCHEMA,
    )


def regression_curve_atlas(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    max_bins: int = mllib.BINS,
) -> DataFrame:
    """Fit eight regressors to each of the linear and quartic problems and write the fitted curves.

    The decision tree, random forest and boosted trees discretize each feature into ``max_bins`` bins.
    """

    def build_chart(train_df: DataFrame, degree: int) -> DataFrame:
        learners = {
            "least_squares": mllib.least_squares(),
            "knn5": NearestNeighbours(5, classifies=False),
            "knn20": NearestNeighbours(20, classifies=False),
            "linear_svr": SupportVectorRegressor(epsilon=0.0),
            "kernel_svr": SupportVectorRegressor(degree=degree),
            "tree": mllib.tree_regressor(bins=max_bins),
            "forest": mllib.forest_regressor(bins=max_bins),
            "boosted": mllib.boosted_regressor(bins=max_bins),
        }
        mesh_df = build_mesh_grid(spark, [CURVE_RANGE], MESH_STEPS)
        scored_df = predict_over_mesh(
            learners, train_df, mesh_df, metrics.r_squared("label", "prediction")
        )
        return scored_df.select(
            "model", col("steps")[0], col("features")[0], "n_train", "prediction", "fit"
        )

    builders = {
        problem: functools.partial(build_chart, degree=degree)
        for problem, degree in CURVE_DEGREES.items()
    }
    return _build_and_write_charts(
        data_dir, Outputs(spark, out_dir), builders, ["x1"], _CURVES_SCHEMA
    )


def _read_problem_points(
    spark: SparkSession, data_dir: str, problem: str, coordinates: Sequence[str]
) -> DataFrame:
    df = read_table(spark, data_dir, "sample_points").filter(
        (col("problem") == problem) & is_finite(*coordinates)
    )
    return df.select("point_id", array(*coordinates), nan_to_null("outcome")).toDF(
        "key", "features", "label"
    )


def _find_neighbours(
    spark: SparkSession,
    data_dir: str,
    problems: Sequence[str],
    coordinates: Sequence[str],
    labelled: Column,
    k: int,
) -> DataFrame:
    def find_knn(problem: str) -> DataFrame:
        df = _read_problem_points(spark, data_dir, problem, coordinates)
        return (
            NearestNeighbours(k)
            .fit(df.filter(labelled))
            .neighbours(df.filter(col("label").isNull()))
        )

    knn_df = run_and_union(
        spark, find_knn, {problem: problem for problem in problems}, "problem"
    )
    return knn_df.withColumnRenamed("key", "point_id")


def _build_and_write_charts(
    data_dir: str,
    store: Outputs,
    builders: Mapping[str, Callable[[DataFrame], DataFrame]],
    coordinates: Sequence[str],
    schema: str,
) -> DataFrame:
    """Build chart data for each problem that has training rows and write the union as a single table."""
    empty_df = literal_table(store.spark, [], schema)

    def build_problem_chart(problem: str) -> DataFrame:
        labelled_df = _read_problem_points(
            store.spark, data_dir, problem, coordinates
        ).filter(is_finite("label"))
        # Filtering leaves uneven partitions, so rebalance before training makes hundreds of passes over them.
        train_df = materialize(labelled_df.hint("rebalance"))
        if train_df.isEmpty():
            return empty_df
        return (
            builders[problem](train_df)
            .select(lit(problem), "*")
            .toDF(*empty_df.columns)
            .to(empty_df.schema)
        )

    return store.write(
        "atlas",
        union_tables(run_concurrently(store.spark, build_problem_chart, builders)),
    )
