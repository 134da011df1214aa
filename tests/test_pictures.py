"""Test image jobs against NumPy reference implementations and digit classifiers on held-out images."""

import itertools
import math

import numpy as np
import pytest

from tabmill.learners.backbone import Backbone
from tabmill.learners.convolution import StoredNetwork
from tabmill.operators.images import AUGMENTATION_RANGES
from tabmill.plans import pictures, recognition
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tests.compare import to_indexed_pandas, given


def load_complete_images(data_dir):
    pixels = given(data_dir, "digit_images")["pixels"].dropna()
    return {
        image_id: flat.reshape(28, 28)
        for image_id, flat in pixels.items()
        if len(flat) == np.isfinite(flat).sum() == 784
    }


def compute_pooled_feature_map(image, conv_filter):
    conv_output = conv_filter.bias + sum(
        conv_filter.weights[3 * i + j] * image[i : i + 26, j : j + 26] / 255
        for i in range(3)
        for j in range(3)
    )
    return np.maximum(conv_output, 0).reshape(13, 2, 13, 2).max(axis=(1, 3)).ravel()


def test_feature_maps_and_predictions(spark, odd_dir):
    units = given(odd_dir, "digit_model").sort_values("unit_no")
    images = load_complete_images(odd_dir)
    conv_units = units.query("layer == 'conv'")
    dense_units = units.query("layer == 'dense'")
    feature_maps = to_indexed_pandas(
        pictures.image_conv_features(spark, odd_dir), "image_id", "unit_no"
    )["feature_map"]
    predictions = to_indexed_pandas(
        pictures.digit_batch_predict(spark, odd_dir), "image_id"
    )
    assert len(feature_maps) == 32 * len(images) and list(
        predictions.dropna(how="all").index
    ) == list(images)
    assert len(predictions) == len(given(odd_dir, "digit_images"))
    for image_id, image in images.items():
        expected = np.array(
            [
                compute_pooled_feature_map(image, unit)
                for unit in conv_units.itertuples()
            ]
        )
        np.testing.assert_allclose(
            np.stack(feature_maps[image_id]), expected, atol=1e-12
        )
        exp_logits = np.exp(
            np.stack(dense_units["weights"]) @ expected.T.ravel()
            + dense_units["bias"].to_numpy()
        )
        assert predictions.loc[image_id].tolist() == pytest.approx(
            [exp_logits.argmax(), exp_logits.max() / exp_logits.sum()]
        )


def test_missing_units_and_weights_default_to_zero(table):
    units = [
        (1, "conv", 3, 0.5, [None, 1.0]),
        (2, "dense", 4, 0.0, [0.0, 0.0, 0.0, 2.0]),
        (3, "conv", 32, 9.0, [1.0]),
    ]
    schema = (
        "unit_id long, layer string, unit_no int, bias double, weights array<double>"
    )
    network = StoredNetwork.load(table(units, schema))
    white_image_df = table([(1, [255] * 784)], "image_id long, pixels array<int>")
    assert network.feature_maps(white_image_df, "image_id").collect() == [
        (1, 3, [1.5] * 169)
    ]
    assert network.transform(white_image_df).first()[2:] == (
        4,
        pytest.approx(math.exp(3) / (9 + math.exp(3))),
    )


def test_augmented_pixels_match_sampled_affine_transform(spark, odd_dir):
    augmented = to_indexed_pandas(pictures.image_augment(spark, odd_dir), "image_id")
    images = load_complete_images(odd_dir)
    assert list(augmented.index) == list(images)
    for name, (low, high) in AUGMENTATION_RANGES.items():
        assert augmented[name].between(low, high).all() and augmented[name].is_unique
    for row in augmented.tail(6).itertuples():
        cos = math.cos(math.radians(row.angle))
        sin = math.sin(math.radians(row.angle))
        for r, c in itertools.product(range(28), repeat=2):
            u = row.zoom_x * (c - 13.5) + row.shift_x
            v = row.zoom_y * (r - 13.5) + row.shift_y
            source_coords = np.clip(
                [13.5 + u * sin + v * cos, 13.5 + u * cos - v * sin], 0, 27
            )
            row_weights, col_weights = np.maximum(
                1 - np.abs(source_coords[:, None] - np.arange(28)), 0
            )
            assert math.isclose(
                row.pixels[28 * r + c],
                row_weights @ images[row.Index] @ col_weights,
                abs_tol=1e-4,
            )


def test_augmentation_is_deterministic_and_varies_by_epoch(spark, odd_dir):
    runs = [pictures.image_augment(spark, odd_dir, epoch=epoch) for epoch in (0, 0, 1)]
    angles, rerun_angles, next_epoch_angles = (
        to_indexed_pandas(run, "image_id")["angle"] for run in runs
    )
    assert angles.equals(rerun_angles) and (angles != next_epoch_angles).all()


def test_network_recognises_held_out_digits(spark, tables_root, tmp_path):
    result = to_indexed_pandas(
        recognition.digit_recognition(spark, f"{tables_root}/sf0.1", str(tmp_path)),
        "image_id",
    )
    test_set = result[result["split"] == "test"]
    train_val_set = result[result["split"] != "test"]
    assert len(test_set) == len(result) // 10
    assert train_val_set[train_val_set["split"] == "valid"].equals(
        train_val_set.tail(math.ceil(len(train_val_set) / 10))
    )
    assert (test_set["digit"] == test_set["predicted"]).mean() > 0.9
    assert to_indexed_pandas(Outputs(spark, str(tmp_path)).read("confusion"))[
        "n_images"
    ].sum() == len(test_set)


def test_training_on_augmented_images(spark, data_dir, tmp_path):
    confusion = to_indexed_pandas(
        recognition.digit_augmented_training(spark, data_dir, str(tmp_path)),
        "digit",
        "predicted",
    )
    counts = confusion["n_images"].unstack().to_numpy()
    assert counts.shape == (10, 10) and set(confusion["n_test"]) == {counts.sum()}
    assert np.trace(counts) > 0.85 * counts.sum()
    assert Outputs(spark, str(tmp_path)).load_weights("model")[0].shape == (784, 256)


def test_softmax_head_classifies_embeddings(spark, data_dir, tmp_path):
    result = to_indexed_pandas(
        recognition.digit_embedding_classify(spark, data_dir, str(tmp_path)), "image_id"
    )
    labelled = result.dropna(subset="digit")
    val_set = labelled.tail(math.ceil(len(labelled) / 10))
    assert (
        val_set.index.equals(result.index[result["split"] == "valid"])
        and result["confidence"].between(0.1, 1).all()
    )
    accuracy = (val_set["digit"] == val_set["predicted"]).mean()
    assert accuracy > 0.85
    assert Outputs(spark, str(tmp_path)).read("validation").first()[
        "accuracy"
    ] == pytest.approx(accuracy)


def test_backbone_matches_numpy_reference(spark, table, odd_dir):
    image = next(iter(load_complete_images(odd_dir).values())) / 255
    units = given(odd_dir, "backbone_model").loc[:9000]
    activations = [np.dstack([image] * 3)]
    for layer_no, layer_units in units.sort_values("unit_no").groupby("layer_no"):
        padded = np.pad(activations[-1], ((1, 1), (1, 1), (0, 0)))
        offsets = range(0, len(activations[-1]), 1 if layer_no % 3 else 2)
        conv_outputs = [
            [
                [
                    unit.bias + padded[r : r + 3, c : c + 3].ravel() @ unit.weights
                    for c in offsets
                ]
                for r in offsets
            ]
            for unit in layer_units.itertuples()
        ]
        activations.append(
            np.maximum(
                np.dstack(conv_outputs) + (activations[-2] if layer_no % 3 == 2 else 0),
                0,
            )
        )
    backbone = Backbone.load(read_table(spark, odd_dir, "backbone_model"))
    image_df = table([(image.ravel().tolist(),)], "pixels array<double>")
    pooled, unpooled = image_df.select(
        backbone.embedding("pixels"), backbone.embedding("pixels", pooled=False)
    ).first()
    np.testing.assert_allclose(unpooled, activations[-1].ravel(), rtol=1e-5)
    np.testing.assert_allclose(pooled, activations[-1].mean(axis=(0, 1)), rtol=1e-5)
    assert (len(pooled), len(unpooled)) == (
        Backbone.width(pooled=True),
        Backbone.width(pooled=False),
    )


def test_head_on_frozen_backbone_recognises_held_out_digits(spark, tables_root):
    test_set = to_indexed_pandas(
        recognition.digit_backbone_transfer(spark, f"{tables_root}/sf0.1")
    ).query("split == 'test'")
    assert (test_set["digit"] == test_set["predicted"]).mean() > 0.9
