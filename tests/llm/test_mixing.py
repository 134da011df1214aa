"""Tests that apportionment matches a reference implementation and that source mixes meet their targets."""

import collections

import numpy as np

from tabmill.llm.mixing import (
    MixConfig,
    allocate_capped_shares,
    mix_documents,
    plan_mix,
    apportion_sainte_lague,
)
from tests.compare import to_indexed_pandas, rows

DOCS_SCHEMA = "doc_id long, text string, source string"


def test_sainte_lague_matches_sequential_highest_quotient_allocation():
    rng = np.random.default_rng(0)
    for weights in [np.array([5.0, 5.0, 5.0, 0.0]), *rng.uniform(0, 9, (20, 4))]:
        caps = rng.integers(0, 15, 4)
        allocation = np.zeros(4, int)
        for total in range(45):
            assert (
                apportion_sainte_lague(weights, total, caps).tolist()
                == allocation.tolist()
            )
            quotients = weights / (2 * allocation + 1) * (allocation < caps)
            allocation[quotients.argmax()] += quotients.max() > 0


def test_redistributes_excess_over_cap():
    assert allocate_capped_shares(
        100, np.array([1.0, 2.0, 1.0, 0.0]), np.array([10, 90, 28, 50])
    ).tolist() == [10, 62, 28, 0]
    assert allocate_capped_shares(
        100, np.array([1.0, 1.0]), np.array([10, 20])
    ).tolist() == [10, 20]


def test_blocks_have_equal_size_and_shards_meet_source_quotas(table):
    sources = ["hot"] * 600 + ["warm"] * 200 + [None] * 20
    docs = table(
        [
            (doc_id, "word " * (doc_id % 70 + 1), source)
            for doc_id, source in enumerate(sources)
        ],
        DOCS_SCHEMA,
    )
    config = MixConfig({"hot": 1, "warm": 2, None: 1}, block_words=16, shards=5)
    mix = to_indexed_pandas(plan_mix(docs, config), "doc_id").fillna({"source": "none"})
    totals = mix.groupby("source").agg(
        size=("size", "sum"), target=("target", "max"), taken=("taken", "sum")
    )
    assert totals.target["none"] == 3 * totals["size"]["none"] and np.isclose(
        totals.target.sum(), mix["size"].sum()
    )
    assert np.isclose(totals.target["warm"], 2 * totals.target["hot"])
    assert ((totals.taken - totals.target).abs() <= 16).all() and (
        mix.taken <= 3 * mix["size"]
    ).all()
    assert (mix.taken <= mix["size"])[mix.source == "hot"].all() and (
        mix.taken >= mix["size"]
    )[600:].all()

    spans = mix.explode("spans").dropna()
    block_sizes = collections.Counter()
    for source, span in zip(spans.source, spans.spans, strict=True):
        block_sizes[source, span["shard"], span["seat"]] += span["words"]
    block_counts = collections.Counter(
        (source, shard) for source, shard, _ in block_sizes
    )
    full_blocks, remainder = divmod(3 * totals["size"]["none"], 16)
    assert (
        block_sizes.pop(("none", 4, full_blocks)) == remainder
        and totals.taken["none"] == totals.target["none"]
    )
    assert set(block_sizes.values()) == {16} and len(block_counts) == 15
    assert all(
        abs(count - totals.target[source] / 16 / 5) < 1.5
        for (source, _), count in block_counts.items()
    )
    assert mix.taken.equals(
        to_indexed_pandas(plan_mix(docs.repartition(3), config), "doc_id").taken
    )


def test_includes_sources_with_size_or_target_below_one_block(table):
    sizes = [("large", 1000)] * 140 + [
        ("tiny", 4),
        ("tiny", 3),
        ("uneven", 23),
        ("rare", 500),
    ]
    docs = table(
        [
            (doc_id, "word " * size, source)
            for doc_id, (source, size) in enumerate(sizes)
        ],
        DOCS_SCHEMA,
    )
    config = MixConfig(
        {"large": 1, "tiny": 1, "uneven": 1, "rare": 1e-5}, block_words=64, shards=3
    )
    sampled_words = (
        to_indexed_pandas(plan_mix(docs, config), "doc_id")
        .groupby("source")
        .taken.sum()
    )
    assert sampled_words[["tiny", "uneven", "rare"]].tolist() == [3 * 7, 3 * 23, 64]
    assert (
        rows(mix_documents(docs, config).where("source = 'tiny'").select("doc_id"))
        == [(140,)] * 3 + [(141,)] * 3
    )


def test_mix_documents_handles_edge_cases_and_conflicting_columns(table):
    records = [
        (None, "a b", "up"),
        *[(1, "c d", "up")] * 2,
        (2, None, "up"),
        (3, "", None),
        (4, "e " * 6, "x"),
    ]
    docs = table([(*row, "mine") for row in records], f"{DOCS_SCHEMA}, size string")
    mixed_df = mix_documents(docs, MixConfig({"up": 1, None: 1}))
    assert mixed_df.columns == docs.columns
    assert (
        rows(mixed_df)
        == [(1, "c d", "up", "mine")] * 4 + [(None, "a b", "up", "mine")] * 2
    )
