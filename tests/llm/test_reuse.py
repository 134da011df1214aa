"""Tests for model save/load round trips and for running jobs from the command line."""

import runpy
import sys

from tabmill.llm.language import LanguageModel, fit_language_model, identify_language
from tabmill.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import read_table
from tests.compare import given, rows


def test_reloaded_language_model_returns_same_predictions_on_unlabelled_text(
    spark, corpus_dir, tmp_path
):
    docs = read_table(spark, corpus_dir, "documents")
    store = Outputs(spark, str(tmp_path))
    model = fit_language_model(docs)
    texts_df = docs.select("doc_id", "text")
    model.save(store)
    assert rows(identify_language(texts_df, LanguageModel.load(store))) == rows(
        identify_language(texts_df, model)
    )


def test_reloaded_toxicity_model_returns_same_scores(spark, corpus_dir, tmp_path):
    docs = read_table(spark, corpus_dir, "documents")
    store = Outputs(spark, str(tmp_path))
    model = fit_toxicity_model(docs, read_table(spark, corpus_dir, "labels"))
    model.save(store)
    assert rows(score_toxicity(docs, ToxicityModel.load(store))) == rows(
        score_toxicity(docs, model)
    )


def test_job_runs_from_command_line(spark, corpus_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(
        sys,
        "argv",
        [
            "llm",
            "run",
            "site_boilerplate",
            "--tables",
            corpus_dir,
            "--out",
            str(tmp_path),
        ],
    )
    runpy.run_module("tabmill.llm", run_name="__main__")
    assert Outputs(spark, str(tmp_path)).read("result").count() == len(
        given(corpus_dir, "pages")
    )
