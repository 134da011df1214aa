"""Tests that sharding assigns each record exactly once, uses contiguous slots and balances shards by byte size."""

import random

from tabmill.llm.sharding import assign_shards, write_shards
from tests.compare import to_indexed_pandas, rows

DOCS_SCHEMA = "doc_id long, text string"


def assert_contiguous_slots(result):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in result.groupby("shard").slot
    )


def test_splits_hot_key_across_shards_and_colocates_small_groups(table):
    rng = random.Random(0)
    texts = [f"{i} " + "x" * int(rng.expovariate(1 / 200)) for i in range(2000)] * 2 + [
        "hot" * 70
    ] * 2000
    docs = table(enumerate(texts), DOCS_SCHEMA)
    result = to_indexed_pandas(assign_shards(docs, 10, range_bytes=20_000), "doc_id")
    shard_sizes = result.groupby("shard")["size"].sum()
    shards_per_text = result.groupby("text").shard.nunique()
    assert result.text.tolist() == texts and shard_sizes.index.tolist() == list(
        range(10)
    )
    assert (shard_sizes / shard_sizes.mean() - 1).abs().max() < 0.1
    assert shards_per_text[shards_per_text > 1].index.tolist() == ["hot" * 70]
    assert_contiguous_slots(result)
    assert result.equals(
        to_indexed_pandas(
            assign_shards(docs.repartition(3), 10, range_bytes=20_000), "doc_id"
        )
    )


def test_handles_edge_cases_and_conflicting_columns(spark, table, tmp_path):
    records = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, "same"),
        (3, "same"),
        (4, "x" * 500_000),
    ]
    sharded_df = assign_shards(
        table(
            [(*row, "mine", "old") for row in records],
            f"{DOCS_SCHEMA}, key string, Slot string",
        ),
        4,
    )
    assert sharded_df.columns == ["doc_id", "text", "key", "size", "shard", "slot"]
    assert rows(sharded_df.select("doc_id", "size")) == [
        (1, 16),
        (2, 16),
        (3, 20),
        (3, 20),
        (4, 500_016),
        (None, 18),
    ]
    assert_contiguous_slots(to_indexed_pandas(sharded_df))
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns)
    ) == rows(sharded_df)
