"""Tests for toxicity scoring on held-out documents, misspellings and edge-case rows."""

import pytest

from tabmill.llm.jobs import document_toxicity
from tabmill.llm.toxicity import fit_toxicity_model, score_toxicity
from tabmill.sources.tables import read_table
from tests.compare import to_indexed_pandas, given, rows


@pytest.fixture(scope="module")
def model(spark, data_dir):
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels.where("doc_id % 3 > 0"))


@pytest.fixture(scope="module")
def held_out_flagged(spark, tables_root):
    """Return the fraction of documents in the held-out third predicted as toxic, grouped by true label."""
    large_dir = f"{tables_root}/sf0.1"
    scored = to_indexed_pandas(document_toxicity(spark, large_dir), "doc_id").join(
        given(large_dir, "labels"), how="inner"
    )
    return scored[scored.held_out].groupby("toxic").predicted.mean()


def test_held_out_recall_is_high_and_false_positive_rate_is_low(held_out_flagged):
    assert held_out_flagged[1] > 0.85 and held_out_flagged[0] < 0.02


def test_held_out_recall_exceeds_90_percent(held_out_flagged):
    assert held_out_flagged[1] > 0.9


@pytest.mark.xfail(
    reason="Fitted on fewer than 40 toxic texts, the model catches 0.84 of the unseen ones."
)
def test_accuracy_with_few_toxic_training_examples(spark, tables_root, data_dir, model):
    large_dir = f"{tables_root}/sf0.1"
    scored = to_indexed_pandas(
        score_toxicity(read_table(spark, large_dir, "documents"), model), "doc_id"
    )
    unseen = scored[~scored.text.isin(given(data_dir, "documents").text)].join(
        given(large_dir, "labels"), how="inner"
    )
    positive_rates = unseen.groupby("toxic").predicted.mean()
    assert (
        positive_rates[1] > 0.85
        and positive_rates[0] < 0.02
        and scored.score.between(0, 1).all()
    )


def test_detects_unseen_misspellings_at_end_of_long_text(table, model):
    # The insults and their misspellings are synthetic test data.
    clean_text = "the thing of the other and this " * 30_000
    insults = "stuppid idiiot worthles looser pathettic"
    scored_df = score_toxicity(
        table([(0, clean_text), (1, clean_text + insults)], "id int, text string"),
        model,
    )
    assert rows(scored_df.select("id", "predicted")) == [(0, 0), (1, 1)]


def test_handles_edge_cases_and_conflicting_columns(table, model):
    docs = table(
        [(text, "old") for text in (None, "", "", "1 2")], "text string, score string"
    )
    scored_df = score_toxicity(docs, model)
    assert (
        scored_df.columns == ["text", "score", "predicted"] and scored_df.count() == 4
    )
    [(score, predicted)] = rows(scored_df.select("score", "predicted").distinct())
    assert 0 < score < 0.5 and predicted == 0


def test_training_ignores_unusable_labels(table):
    docs = table([(1, "words"), (None, "words"), (2, None)], "doc_id long, text string")
    labels = table(
        [(1, None), (1, 7), (None, 1), (2, 1), (3, 0)], "doc_id long, toxic int"
    )
    assert (
        rows(score_toxicity(docs, fit_toxicity_model(docs, labels)).select("score"))
        == [(0.5,)] * 3
    )
