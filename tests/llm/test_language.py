"""Tests for CRF inference against brute force, and for language identification on held-out and code-switched text."""

import itertools

import numpy as np
import pytest

from tabmill.llm.crf import forward_backward
from tabmill.llm.language import (
    fit_language_model,
    identify_language,
    filter_by_language,
)
from tabmill.sources.tables import read_table
from tests.compare import to_indexed_pandas, given, rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    return fit_language_model(
        read_table(spark, data_dir, "documents").where("doc_id % 2 = 0")
    )


def test_marginals_and_transition_counts_match_brute_force():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(3, 6))
    transitions = rng.normal(size=(3, 3))
    is_start = np.arange(6) % 4 == 0
    marginals = np.zeros((3, 6))
    transition_counts = np.zeros((3, 3))
    for path in map(np.array, itertools.product(range(3), repeat=6)):
        transition_indices = (path[:-1][~is_start[1:]], path[1:][~is_start[1:]])
        weight = np.exp(
            scores[path, np.arange(6)].sum() + transitions[transition_indices].sum()
        )
        marginals[path, np.arange(6)] += weight
        np.add.at(transition_counts, transition_indices, weight)
    posterior = forward_backward(scores, transitions, is_start)
    total_weight = marginals[:, 0].sum()
    np.testing.assert_allclose(posterior.marginals(), marginals / total_weight)
    np.testing.assert_allclose(
        posterior.expected_transitions(transitions, is_start),
        transition_counts / total_weight,
    )


def test_evidence_propagates_through_long_chain_with_strong_self_transitions():
    scores, p_stay = np.zeros((2, 1000)), 0.999
    scores[0, 0] = 50
    posterior = forward_backward(
        scores,
        np.log([[p_stay, 1 - p_stay], [1 - p_stay, p_stay]]),
        np.arange(1000) == 0,
    )
    np.testing.assert_allclose(
        posterior.marginals()[0], (1 + (2 * p_stay - 1) ** np.arange(1000)) / 2
    )


def test_held_out_accuracy(spark, data_dir, model):
    result = to_indexed_pandas(
        identify_language(
            read_table(spark, data_dir, "documents").where("doc_id % 2 = 1"), model
        )
    )
    assert (result.lang_pred == result.lang).mean() > 0.97 and result.score.between(
        0, 1
    ).all()
    assert (model.transitions.argmax(axis=1) == np.arange(4)).all()


def test_detects_language_switches_throughout_long_text(table, data_dir, model):
    held_out_texts = (
        given(data_dir, "documents")[1::2].groupby("lang").text.agg(" ".join)
    )
    words = {
        lang: [word for word in text.split() if word.isalpha()][:40]
        for lang, text in held_out_texts.items()
    }
    text = " ".join(words["de"] + words["en"] * 3000 + words["es"])
    runs = identify_language(table([(text,)], "text string"), model).first().lang_runs
    assert [run.lang for run in runs] == ["de", "en", "es"]
    np.testing.assert_allclose([run.words for run in runs], [40, 120_000, 40], atol=3)


def test_handles_edge_cases_and_conflicting_columns(table, model):
    texts = [None, "", "1 + 2", "́", "of the and", "of the and"]
    docs = table(
        [(text, "mine", "old") for text in texts],
        "text string, found string, score string",
    )
    labelled_df = identify_language(docs, model)
    assert labelled_df.columns == ["text", "found", "lang_pred", "score", "lang_runs"]
    assert (
        rows(labelled_df.selectExpr("lang_pred", "score > 0"))
        == [("en", True)] * 2 + [("und", False)] * 4
    )
    assert rows(filter_by_language(docs, model)) == [("of the and", "mine", "old")] * 2
    assert filter_by_language(docs, model, ["fr"]).isEmpty()


def test_language_is_undetermined_without_usable_labels(table):
    docs = table([("some words", None), ("123", "en")], "text string, lang string")
    assert (
        rows(
            identify_language(docs, fit_language_model(docs)).select(
                "lang_pred", "score"
            )
        )
        == [("und", 0.0)] * 2
    )
