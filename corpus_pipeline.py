"""Build training shards from raw documents: language ID, deduplication, decontamination, mixing and sharding.

Every stage processes the full text regardless of length, returns no rows for empty input, and passes extra columns
through unchanged, whatever their names. Only the final stage adds columns.
"""

from pyspark.sql import DataFrame, SparkSession

from tabmill.llm import language
from tabmill.llm.decontamination import drop_contaminated
from tabmill.llm.jobs import MIX_CONFIG, SHARDS
from tabmill.llm.mixing import mix_documents
from tabmill.llm.near_duplicates import SimilarityConfig, drop_near_duplicates
from tabmill.llm.sharding import assign_shards
from tabmill.scratch import new_scratch_path, job_scope, workspace
from tabmill.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents in which a learned language accounts for at least half the words.

    Documents with no letters, including null and empty texts, are dropped. Rows with a null ``lang`` are excluded from
    training but still scored on their text alone. Duplicate rows are either all kept or all dropped.
    """
    return language.filter_by_language(
        docs, language.fit_language_model(docs), min_score=0.5
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each cluster of near-duplicates (five-word shingle similarity of at least 80%).

    The threshold is inclusive. Rows with no id or no words never match and are kept, as are all rows with a kept id.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, threshold=0.8))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage.

    Each row is checked on its own text, even if its id is null or duplicated. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents so that each source contributes its target share of words.

    Null is treated as a separate source, and every row counts as a document, even if its id is null or duplicated.
    Texts with no words are dropped. Ties between sources for a block are broken by source name.
    """
    return mix_documents(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's size and assign it a slot in shards of roughly equal byte size.

    Existing ``size``, ``shard`` and ``slot`` columns are overwritten. Every row gets its own slot, including duplicate
    and all-null rows.
    """
    return assign_shards(docs, SHARDS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and write the result to ``out_dir`` or a new shared directory.

    Each stage reads the previous stage's Parquet output. Only the final table is retained after the run.
    """
    out_dir = out_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with workspace(spark) as store:
        for _, stage in intermediate_stages:
            with job_scope(spark):
                docs = store(stage(spark, docs, sf_dir))
        with job_scope(spark):
            final_stage(spark, docs, sf_dir).write.parquet(out_dir)
    return spark.read.parquet(out_dir)
