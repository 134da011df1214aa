"""Tests for the jobs on full tables with edge-case rows, on empty tables, and as an end-to-end pipeline."""

import html
import re
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tabmill.llm import definitions, jobs
from tabmill.llm.decontamination import find_leaks
from tabmill.sources.tables import read_table
from tests.compare import assert_same_rows, to_indexed_pandas, given, run_sql


@pytest.fixture(scope="module")
def empty_dir(corpus_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "benchmark", "labels"):
        pq.write_table(
            pq.read_table(f"{corpus_dir}/{name}.parquet").slice(0, 0),
            tables_dir / f"{name}.parquet",
        )
    return str(tables_dir)


@pytest.fixture(scope="module")
def docs(corpus_dir):
    return given(corpus_dir, "documents")


def hash_buckets(docs, folds):
    return np.array([zlib.crc32(str(doc_id).encode()) % folds for doc_id in docs.index])


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_classes, definitions.NEAR_DUPLICATE_CLASSES_SQL),
        (jobs.embedding_neighbours, definitions.EMBEDDING_NEIGHBOURS_SQL),
        (jobs.site_boilerplate, definitions.SITE_BOILERPLATE_SQL),
        (jobs.page_archive, definitions.PAGE_ARCHIVE_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_job_matches_reference_sql(spark, corpus_dir, job, statement):
    assert_same_rows(job(spark, corpus_dir).toArrow(), run_sql(statement, corpus_dir))


def test_shard_manifest_matches_documents(spark, corpus_dir, docs):
    manifest = to_indexed_pandas(jobs.document_shards(spark, corpus_dir), "doc_id")
    assert manifest["size"].tolist() == [
        len(text.encode()) + 16 for text in docs.text.fillna("")
    ]
    assert manifest.text_crc32.dropna().tolist() == [
        zlib.crc32(text.encode()) for text in docs.text.dropna()
    ]
    assert (
        manifest.shard.between(0, 39).all()
        and set(manifest.law) == {"bytes"}
        and manifest.grown_shard.isna().all()
    )


def test_removes_boilerplate_and_keeps_articles_for_largest_host(spark, tables_root):
    tables_dir = f"{tables_root}/sf0.1"
    cleaned = to_indexed_pandas(
        jobs.site_boilerplate(spark, tables_dir), "page_id"
    ).join(given(tables_dir, "pages"))
    top_host_pages = cleaned[cleaned.host == cleaned.host.mode()[0]]

    def retention_rate(pattern):
        pages = zip(
            top_host_pages.html.str.findall(pattern),
            top_host_pages.clean_text.str.split("\n"),
            strict=True,
        )
        return np.mean(
            [
                html.unescape(line).strip() in clean_lines
                for lines, clean_lines in pages
                for line in lines
            ]
        )

    assert (
        retention_rate(r"<li><a [^<>]*>([^<\n]+)") < 0.15
        and retention_rate(r'<div class="ad">([^<\n]+)') < 0.15
    )
    assert (
        retention_rate(r"<footer>([^<\n]+)") < 0.15
        and retention_rate(r"<p>([^<\n]{100,})</p>") > 0.95
    )


def test_source_mix_meets_targets(spark, corpus_dir, docs):
    mix = to_indexed_pandas(jobs.source_mix(spark, corpus_dir), "doc_id")
    assert mix["size"].tolist() == [
        len(text.encode().split()) for text in docs.text.fillna("")
    ]
    sources = mix.groupby("source", dropna=False).agg(
        {"source_size": "max", "target": "max", "taken": "sum"}
    )
    target_ratios = (sources.target / (np.arange(len(sources)) % 3 + 1))[
        sources.target < 3 * sources.source_size
    ]
    assert np.isclose(sources.target.sum(), mix["size"].sum()) and np.allclose(
        target_ratios, target_ratios.max()
    )
    assert (sources.taken - sources.target).abs().max() < 16 and (
        mix.taken <= 3 * mix["size"]
    ).all()


def test_language_identification_on_held_out_split(spark, corpus_dir, docs):
    result = to_indexed_pandas(jobs.document_languages(spark, corpus_dir), "doc_id")
    has_letters = docs.text.fillna("").map(lambda text: any(map(str.isalpha, text)))
    assert (result.held_out == (hash_buckets(docs, 4) == 2)).all() and (
        (result.lang_pred != "und") == has_letters
    ).all()
    assert (result.lang_pred == docs.lang)[result.held_out & has_letters].mean() > 0.9


def test_held_out_labels_do_not_leak_into_toxicity_model(
    spark, corpus_dir, docs, tmp_path
):
    labels = given(corpus_dir, "labels")
    labels.loc[hash_buckets(labels, 3) == 1, "toxic"] = 1
    labels.reset_index().to_parquet(tmp_path / "labels.parquet")
    docs.assign(lang="xx", source="other").reset_index().to_parquet(
        tmp_path / "documents.parquet"
    )
    baseline, perturbed = (
        to_indexed_pandas(jobs.document_toxicity(spark, path), "doc_id")
        for path in (corpus_dir, str(tmp_path))
    )
    np.testing.assert_allclose(baseline.score, perturbed.score)
    assert (baseline.held_out == (hash_buckets(docs, 3) == 1)).all() and (
        baseline.predicted == (baseline.score >= 0.7)
    ).all()


def test_detects_all_licence_notices(spark, corpus_dir, docs):
    result = to_indexed_pandas(jobs.document_licences(spark, corpus_dir), "doc_id")
    has_notice = docs.text.fillna("").str.contains("icense|rights reserved")
    assert has_notice.any() and (result.scope.notna() == has_notice).all()


@pytest.mark.parametrize(
    "job", [jobs.site_boilerplate, jobs.benchmark_leaks, jobs.document_licences]
)
def test_native_jobs_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, corpus_dir, monkeypatch, job
):
    step_dfs = []
    writer_cls = type(spark.range(0).write)
    write_parquet = writer_cls.parquet
    monkeypatch.setattr(
        writer_cls,
        "parquet",
        lambda self, path: (step_dfs.append(self._df), write_parquet(self, path)),
    )
    step_dfs.append(job(spark, corpus_dir))
    plans = " ".join(
        df._jdf.queryExecution().executedPlan().toString() for df in step_dfs
    )
    assert len(step_dfs) > 1 and not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plans
    )


@pytest.mark.parametrize(
    "job",
    [
        corpus_pipeline.run,
        jobs.embedding_neighbours,
        jobs.site_boilerplate,
        jobs.page_archive,
        jobs.document_toxicity,
        jobs.document_licences,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


def test_pipeline_applies_all_stages(spark, corpus_dir, docs, tmp_path):
    result_df = corpus_pipeline.run(spark, corpus_dir, str(tmp_path / "shards"))
    output = to_indexed_pandas(result_df, "doc_id")
    assert output.columns.tolist() == [*docs.columns, "size", "shard", "slot"]
    assert (
        output.text.equals(docs.text[output.index])
        and not output.duplicated(["shard", "slot"]).any()
    )
    assert {9001, 9002, 9003, 9004}.isdisjoint(
        output.index
    ) and output.text.nunique() == output.index.nunique() > 100
    assert (
        find_leaks(result_df, read_table(spark, corpus_dir, "benchmark"))
        .where("contaminated")
        .isEmpty()
    )
    assert output.index.value_counts().max() == 3
