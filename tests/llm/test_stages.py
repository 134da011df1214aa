"""Tests for each pipeline stage in isolation, on edge-case rows whose extra columns conflict with internal names."""

import pytest

import corpus_pipeline
from tests.compare import given, rows

CONFLICTING_COLUMNS = ("id", "key", "score", "size", "lane", "aside_0", "_salt")
SCHEMA = "doc_id long, text string, lang string, source string, " + ", ".join(
    f"{name} string" for name in CONFLICTING_COLUMNS
)


@pytest.fixture
def docs(table, prose, corpus_dir):
    """Return synthetic documents, each with its test case name in every conflicting column."""
    text = " ".join(prose(40))
    long_text = " ".join(prose(30_000))
    benchmark_text = max(given(corpus_dir, "benchmark").text.dropna(), key=len)
    cases = [
        ("nulls", None, None, None, None),
        ("empty", 1, "", "en", "a"),
        ("twice", 2, text, "en", "a"),
        ("twice", 2, text, "en", "a"),
        ("copy", 3, text, None, None),
        ("no id", None, text, "en", "a"),
        ("long leak", 4, f"{long_text} {benchmark_text}", "en", "a"),
    ]
    return table(
        [(*row, *[name] * len(CONFLICTING_COLUMNS)) for name, *row in cases], SCHEMA
    )


@pytest.mark.parametrize(
    "stage, dropped",
    [
        (corpus_pipeline.keep_known_languages, {"nulls", "empty"}),
        (corpus_pipeline.deduplicate, {"copy"}),
        (corpus_pipeline.decontaminate, {"long leak"}),
    ],
)
def test_filter_stage_drops_only_expected_rows_and_preserves_schema(
    spark, corpus_dir, docs, stage, dropped
):
    result_df = stage(spark, docs, corpus_dir)
    assert result_df.dtypes == docs.dtypes and rows(result_df) == [
        row for row in rows(docs) if row[-1] not in dropped
    ]


def test_mix_oversamples_small_source_and_drops_empty_texts(spark, corpus_dir, docs):
    mixed_df = corpus_pipeline.mix_sources(spark, docs, corpus_dir)
    mixed_rows = rows(mixed_df)
    case_names = [row[-1] for row in mixed_rows]
    assert mixed_df.dtypes == docs.dtypes and set(mixed_rows) <= set(rows(docs))
    assert case_names.count("copy") == 3 and {"nulls", "empty"}.isdisjoint(case_names)


def test_shard_assigns_unique_slot_to_each_row(spark, corpus_dir, docs):
    sharded_df = corpus_pipeline.shard(spark, docs, corpus_dir)
    sharded_rows = rows(sharded_df)
    assert sharded_df.columns[-3:] == ["size", "shard", "slot"]
    assert [row[:-3] for row in sharded_rows] == rows(docs.drop("size")) and len(
        {row[-2:] for row in sharded_rows}
    ) == 7
