"""Jobs that run the corpus operators with production settings. Each takes a Spark session and a data directory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit

from tabmill.llm import boilerplate, language, toxicity, warc
from tabmill.llm.archive import Archive
from tabmill.llm.decontamination import find_leaks
from tabmill.llm.licences import scan_licences
from tabmill.llm.mixing import MixConfig, plan_mix
from tabmill.llm.near_duplicates import SimilarityConfig, find_duplicate_clusters
from tabmill.llm.sharding import assign_shards
from tabmill.llm.vector_search import nearest_neighbours
from tabmill.operators.joins import merge
from tabmill.scratch import new_scratch_path, materialize
from tabmill.sources.tables import read_table

SHARDS = 40


def cycling_weights(sources: Sequence[str | None]) -> list[int]:
    """Assign the repeating weights 1, 2, 3, 1, 2, 3, ... to the sources in order."""
    return [i % 3 + 1 for i in range(len(sources))]


MIX_CONFIG = MixConfig(cycling_weights, budget=1.0, max_epochs=3, shards=SHARDS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents, linking pairs with at least 85% Jaccard similarity on three-word shingles."""
    return find_duplicate_clusters(
        read_table(spark, data_dir, "documents"),
        SimilarityConfig(shingle_words=3, threshold=0.85),
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 20, find its 20 nearest neighbours in the table by inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a manifest of 40 shards balanced by byte size, with each document's shard, slot and text checksum."""
    checksum = crc32(col("text").cast("binary")).alias("text_crc32")
    sharded = assign_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text", checksum),
        SHARDS,
    )
    sharded = sharded.withColumns(
        {"law": lit("bytes"), "grown_shard": lit(None).cast("int")}
    )
    return sharded.select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def site_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's visible text and remove lines that appear on more than 1% of its host's pages.

    The threshold is low because sites rotate menus, adverts and footers: one of 60 variants is on only 1.7% of pages.
    """
    pages = read_table(spark, data_dir, "pages").select(
        "page_id",
        boilerplate.extract_host("url").alias("host"),
        boilerplate.extract_visible_text("html").alias("text"),
    )
    # Materialize the text: counting and filtering both read it, and HTML extraction costs more than either step.
    return boilerplate.drop_boilerplate(
        materialize(pages), max_ratio=0.01, min_pages=2
    ).drop("text")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, excluding the ``held_out`` quarter from model training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _is_held_out(4, 2)
    )
    model = language.fit_language_model(docs.filter("not held_out"))
    return language.identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "lang_runs"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a corpus-sized mix, with at most three epochs per source."""
    mix = plan_mix(read_table(spark, data_dir, "documents"), MIX_CONFIG)
    return mix.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "spans"
    )


def page_archive(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> DataFrame:
    """Archive all pages by content hash, export them as WARC files with revisit records, and index those files.

    The pages have no capture timestamp, so ``captured_at`` is used for all of them.
    """
    out_dir = out_dir or new_scratch_path(spark, "pages")
    records = warc.build_response_records(
        read_table(spark, data_dir, "pages"), captured_at
    )
    warc.write_warc(
        Archive.create(records, f"{out_dir}/archive").deduplicated_records(),
        f"{out_dir}/warc",
    )

    columns = {
        "page_id": warc.field("Page-ID").cast("long"),
        "record_type": warc.field("WARC-Type"),
        "holder": coalesce(warc.field("WARC-Refers-To"), warc.field("WARC-Record-ID")),
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": warc.payload_digest("payload"),
    }
    index = materialize(
        warc.read_warc(spark, f"{out_dir}/warc").withColumns(columns).select(*columns)
    )
    responses = index.filter("record_type = 'response'")
    originals = responses.select(
        "holder", "payload_bytes", "payload_digest", col("page_id").alias("refers_to")
    )
    revisits = index.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "holder"
    )
    resolved = merge(revisits, originals, ["holder"], "left").unionByName(
        responses, allowMissingColumns=True
    )
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the toxicity of every document, excluding the labels of the ``held_out`` third from model training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _is_held_out(3, 1)
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .filter(~_is_held_out(3, 1))
    )
    model = toxicity.fit_toxicity_model(docs, labels)
    return toxicity.score_toxicity(docs, model, threshold=0.7).select(
        "doc_id", "held_out", "score", "predicted"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and where each document has a 13-word benchmark overlap, allowing up to two substitutions."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect known licences in each document, matching either its full text or a notice it contains."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def _is_held_out(folds: int, fold: int) -> Column:
    return (
        (crc32(col("doc_id").cast("string").cast("binary")) % folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
