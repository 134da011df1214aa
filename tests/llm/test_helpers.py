"""Tests for key filters, connected components and size-limited sampling."""

import random

import pyarrow.compute as pc

from tabmill.llm import sieve
from tabmill.llm.components import connected_components
from tabmill.llm.samples import sample_by_label
from tabmill.scratch import materialize
from tests.compare import rows


def test_saturated_filter_returns_exact_matches(table, monkeypatch):
    monkeypatch.setattr(sieve, "SLOTS", 2)
    df = table(
        [(key, "clash") for key in [*range(300), None, 3]], "id long, key0 string"
    )
    keys_df = table([(key,) for key in [*range(0, 300, 3), None, 3]], "id long")
    assert [row[0] for row in rows(sieve.listed(df, keys_df, "id"))] == [
        0,
        3,
        *range(3, 300, 3),
        None,
    ]
    assert [row[0] for row in rows(sieve.exact_anti_join(df, keys_df, "id"))] == [
        key for key in range(300) if key % 3
    ]


def test_connected_components_on_path_and_star_graphs(table):
    path = random.Random(1).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(100, 400)),
        (500, 500),
        (path[1], path[0]),
    ]
    components = dict(
        rows(connected_components(table(edges, "a long, b long"), materialize))
    )
    assert components == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 400), 999], 100
    )


def test_sample_respects_limits_and_keeps_rare_label_regardless_of_partitioning(table):
    examples = [("common", f"text {i}") for i in range(2000)] + [
        ("common", "copy")
    ] * 1000
    examples = table(
        [*examples, ("rare", "one"), ("rare", "x" * 999), (None, "none")],
        "label string, text string",
    )
    sample = sample_by_label(examples, rows=100, size=600, seed=1)
    assert (
        20 < len(sample) <= 100
        and pc.sum(pc.binary_length(sample["text"])).as_py() <= 600
    )
    assert sample.filter(pc.field("label") == "rare")["text"].to_pylist() == ["one"]
    assert sample == sample_by_label(
        examples.repartition(3), rows=100, size=600, seed=1
    )
