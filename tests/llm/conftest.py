"""Fixtures for corpus tables with edge-case rows and for synthetic text."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tabmill.operators import joins

# These rows are synthetic test data.
EDGE_CASE_ROWS = {
    "documents": [
        (9001, None, None, None, None),
        (9002, "", "en", "src0", 0),
        (9003, " \t\n", "en", None, 3),
        (9004, "12 + 34", "de", "src1", 7),
        (9005, "Two Words", None, "Zeta", 9),
        (9006, "two\x0bWORDS ", "en", "émile", 10),
        (9007, "Ünï côdé tied", "fr", None, 13),
        (9008, "ünï côdé tied", "fr", "src1", 13),
        (
            -9009,
            " ".join(f"the thing{number % 997}" for number in range(15_000)),
            "en",
            "src2",
            1,
        ),
    ],
    "embeddings": [
        (9000, None, None),
        (9020, [0.0] * 64, 1),
        (9040, [math.nan] + [1.0] * 63, 1),
        (9041, [None] + [1.0] * 63, 1),
        (9042, [math.inf] * 64, 1),
        (9043, [], 1),
        *[(vector_id, [0.5] * 64, 2) for vector_id in (9060, 9061, 9062)],
        *[(vector_id, [1.0, -2.0], 3) for vector_id in (-20, 9081)],
    ],
    "pages": [
        (9001, None, None),
        (9002, "https://a.example/empty", ""),
        *[
            (
                9010 + i,
                f"https://b.example/{i} x",
                "<p>é</p>\r\n\r\nWARC/1.1\r\n<p>2 &lt; 3",
            )
            for i in range(3)
        ],
    ],
    "benchmark": [(9001, None), (9002, ""), (9003, "of the")],
    "labels": [(9001, None, 1), (9002, 1, None), (9999, 1, 1)],
}


@pytest.fixture(scope="session")
def corpus_dir(tables_root, tmp_path_factory):
    """Return a directory containing the smallest corpus tables with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        source = pq.read_table(f"{tables_root}/sf0.001/{name}.parquet")
        edge_cases = pa.Table.from_pylist(
            [dict(zip(source.column_names, row, strict=True)) for row in rows],
            source.schema,
        )
        pq.write_table(
            pa.concat_tables([source, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture
def prose():
    """Return a function that generates a list of random words, with duplicates very unlikely."""
    rng = random.Random(7)
    return lambda count: [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(count)
    ]


@pytest.fixture
def salted_keys(no_broadcasts, monkeypatch):
    """Treat keys with more than ten rows as hot, and record the names of the join key columns that get salted."""
    key_names = set()
    original_literal_table = joins.literal_table

    def literal_table_spy(spark, salts, schema):
        key_names.update(schema.names[:-1])
        return original_literal_table(spark, salts, schema)

    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    monkeypatch.setattr(joins, "literal_table", literal_table_spy)
    return key_names
