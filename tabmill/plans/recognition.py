"""Training digit classifiers on pixels and on embeddings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_size, col, count, lit

from tabmill.functions import arrays
from tabmill.functions.logic import case_when, is_true
from tabmill.learners.backbone import Backbone
from tabmill.learners.cells import ApproximateNeighbours
from tabmill.learners.neighbours import farthest, majority
from tabmill.learners.network import (
    DenseNetwork,
    EarlyStopping,
    Trainer,
    Weights,
    network_outputs,
)
from tabmill.learners.shards import ExampleShards
from tabmill.learners.softmax import fit_softmax
from tabmill.operators import images, metrics
from tabmill.operators.splits import is_in_latest_fraction, in_sample
from tabmill.plans.inputs import NUM_DIGIT_CLASSES, SEED, read_digit_images
from tabmill.scratch import materialize
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table

EMBEDDING_SIZE = 32
HOLDOUT_FRACTION = 0.1
EPOCHS, PATIENCE = 30, 3
PIXEL_NETWORK = DenseNetwork(
    (images.NUM_PIXELS, 256, 128, 64, NUM_DIGIT_CLASSES), classifies=True, dropout=0.1
)


def digit_recognition(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train a dense network with early stopping on validation accuracy, and classify images with the best weights.

    Writes the ``model``, the test ``confusion`` matrix, the ``label_counts`` and the excluded images (``left_out``).
    """
    outputs = Outputs(spark, out_dir)
    images_df = read_digit_images(spark, data_dir)
    exclusion_reason = case_when(
        [(~images.has_all_pixels(), "not whole"), (~_has_label(), "no label")]
    )
    outputs.write(
        "left_out",
        images_df.select("image_id", exclusion_reason.alias("reason")).dropna(),
    )
    trainer = Trainer(PIXEL_NETWORK, SEED, rate=3e-3, decay=0.95)
    examples = _prepare_examples(images_df, HOLDOUT_FRACTION)
    predictions = _train_with_validation(
        examples, trainer, PIXEL_NETWORK.initial_weights(SEED), outputs
    )
    outputs.write(
        "label_counts", predictions.groupBy("digit").agg(count("*").alias("n_images"))
    )
    return predictions


def digit_augmented_training(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train the dense network with random image augmentation in each epoch, and return its test confusion matrix."""
    outputs = Outputs(spark, out_dir)
    examples = _prepare_examples(read_digit_images(spark, data_dir), valid_share=0)
    trainer = Trainer(
        PIXEL_NETWORK, SEED, rate=3e-3, decay=0.95, distort=images.distort_at_random
    )
    weights = PIXEL_NETWORK.initial_weights(SEED)
    with _build_shards(examples, images.NUM_PIXELS) as shards:
        for epoch in trainer.epochs(shards, weights, EPOCHS):
            weights = epoch.weights
    outputs.save_weights("model", weights)
    test_examples = examples.filter(col("split") == "test")
    predictions = outputs.write(
        "test_predictions", _predict(test_examples, trainer, weights)
    )
    return _build_confusion_matrix(predictions).withColumn(
        "n_test", lit(predictions.count()).cast("long")
    )


def digit_embedding_classify(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Fit a softmax layer on a pretrained network's embeddings, and classify both labelled and unlabelled images.

    The latest 10% of labelled images are held out. Writes the ``layer`` and its ``validation`` metrics.
    """
    outputs = Outputs(spark, out_dir)
    embeddings = _read_embeddings(spark, data_dir)
    is_validation = is_in_latest_fraction(
        embeddings.filter(_has_label()), "key", HOLDOUT_FRACTION
    )
    examples = embeddings.withColumn(
        "split",
        case_when([(~_has_label(), "unlabelled"), (is_validation, "valid")], "train"),
    )
    layer = fit_softmax(examples.filter(col("split") == "train"), NUM_DIGIT_CLASSES)
    outputs.write("layer", layer.as_table(spark))

    scored = layer.transform(examples)
    validation_metrics = scored.filter(col("split") == "valid").agg(
        metrics.accuracy("digit", "predicted").alias("accuracy"),
        metrics.multiclass_log_loss("digit", "probabilities").alias("log_loss"),
    )
    outputs.write("validation", validation_metrics)
    return scored.select(
        col("key").alias("image_id"), "digit", "split", "predicted", "confidence"
    )


def digit_backbone_transfer(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, pooled: bool = False
) -> DataFrame:
    """Embed each image once with a frozen pretrained backbone, and train a softmax head on the embeddings.

    Splits and early stopping match ``digit_recognition``. The head's input is the backbone's final feature maps,
    average-pooled if ``pooled``. Writes the ``embeddings``, the head as ``model`` and the test ``confusion`` matrix.
    """
    outputs = Outputs(spark, out_dir)
    backbone = Backbone.load(read_table(spark, data_dir, "backbone_model"))
    examples = _prepare_examples(read_digit_images(spark, data_dir), HOLDOUT_FRACTION)
    embeddings = outputs.write(
        "embeddings",
        examples.withColumn("features", backbone.embedding("features", pooled)),
    )
    head = DenseNetwork((Backbone.width(pooled), NUM_DIGIT_CLASSES), classifies=True)
    trainer = Trainer(head, SEED, rate=3e-3, decay=0.95)
    return _train_with_validation(
        embeddings, trainer, head.initial_weights(SEED), outputs
    )


def approx_knn_classify(
    spark: SparkSession, data_dir: str, recall: float = 0.97
) -> DataFrame:
    """Classify each unlabelled image embedding by majority vote of its five approximate nearest labelled neighbours."""
    embeddings = _read_embeddings(spark, data_dir)
    neighbours = col("neighbours")
    index = ApproximateNeighbours(5, recall=recall).fit(
        embeddings.filter(col("digit").isNotNull())
    )
    return index.neighbours(embeddings.filter(col("digit").isNull())).select(
        col("key").alias("image_id"),
        neighbours["key"].alias("neighbour_ids"),
        farthest(neighbours).alias("radius"),
        majority(neighbours["label"])["label"].cast("int").alias("predicted"),
    )


def _has_label() -> Column:
    return is_true(col("digit").between(0, NUM_DIGIT_CLASSES - 1))


def _read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    images_df = read_table(spark, data_dir, "digit_images")
    usable_images = images_df.filter(
        (array_size("embedding") == EMBEDDING_SIZE) & arrays.all_finite("embedding")
    )
    return usable_images.select("image_id", "embedding", "digit", "digit").toDF(
        "key", "features", "label", "digit"
    )


def _prepare_examples(images_df: DataFrame, valid_share: float) -> DataFrame:
    """Scale and split the complete, labelled images: a random 10% for test, the latest of the rest for validation."""
    usable_images = images_df.filter(images.has_all_pixels() & _has_label())
    image_stats = materialize(
        usable_images.select("image_id", array_max("pixels").alias("brightest"))
    )
    is_test = in_sample(image_stats, "image_id", HOLDOUT_FRACTION, f"tests:{SEED}")
    is_validation = is_in_latest_fraction(
        image_stats.filter(~is_test), "image_id", valid_share
    )
    return usable_images.select(
        col("image_id").alias("key"),
        images.scale_pixels(
            image_stats.agg(F.max("brightest")).first()[0], channels=1
        ).alias("features"),
        col("digit").alias("label"),
        case_when([(is_test, "test"), (is_validation, "valid")], "train").alias(
            "split"
        ),
    )


def _build_shards(examples: DataFrame, width: int) -> ExampleShards:
    train_valid_df = examples.filter(col("split") != "test").withColumn(
        "trains", col("split") == "train"
    )
    return ExampleShards(train_valid_df.drop("split"), grain=100, width=width)


def _train_with_validation(
    examples: DataFrame, trainer: Trainer, weights: Weights, outputs: Outputs
) -> DataFrame:
    early_stopping = EarlyStopping(PATIENCE)
    with _build_shards(examples, width=len(weights[0])) as shards:
        for epoch in trainer.epochs(shards, weights, EPOCHS):
            if early_stopping.improves(epoch.valid_error):
                weights = epoch.weights
            if early_stopping.exhausted:
                break
    outputs.save_weights("model", weights)
    predictions = outputs.write("predictions", _predict(examples, trainer, weights))
    outputs.write(
        "confusion", _build_confusion_matrix(predictions.filter(col("split") == "test"))
    )
    return predictions


def _predict(examples: DataFrame, trainer: Trainer, weights: Weights) -> DataFrame:
    scored = examples.withColumn(
        "chances", network_outputs(trainer.network, weights, "features")
    )
    predicted = arrays.argmax("chances").alias("predicted")
    return scored.select(
        col("key").alias("image_id"), col("label").alias("digit"), "split", predicted
    )


def _build_confusion_matrix(predictions: DataFrame) -> DataFrame:
    return metrics.confusion_matrix(
        predictions, "digit", "predicted", NUM_DIGIT_CLASSES
    ).withColumnRenamed("n", "n_images")
