"""Tests for spaced-seed contamination detection against a brute-force sliding-window reference."""

import itertools
import random

import pytest

from tabmill.llm.decontamination import OverlapConfig, drop_contaminated, find_leaks
from tests.compare import rows

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def find_contaminated_positions(words, items):
    positions = set()
    for item in items:
        window_size, max_mismatches = (
            (13, 2) if len(item) >= 13 else (len(item), int(len(item) >= 8))
        )
        for doc_start, item_start in itertools.product(
            range(len(words) - window_size + 1), range(len(item) - window_size + 1)
        ):
            if (
                sum(
                    words[doc_start + i] != item[item_start + i]
                    for i in range(window_size)
                )
                <= max_mismatches
            ):
                positions.update(range(doc_start, doc_start + window_size))
    return sorted(positions)


def test_find_leaks_matches_brute_force(table, prose, salted_keys):
    rng = random.Random(0)
    items = [prose(13), prose(40), prose(9), prose(7)]
    mismatch_cases = [*itertools.combinations(range(13), 2), (0, 1, 2), (0, 6, 12)]
    texts = [
        ["x" if pos in mismatches else word for pos, word in enumerate(items[0])]
        for mismatches in mismatch_cases
    ]
    for item in rng.choices(items, k=120):
        mutated = ["x" if rng.random() < 0.12 else word for word in item][
            rng.choice([0, 0, 1, 5]) :
        ]
        texts.append(
            prose(rng.randrange(12))
            + mutated * rng.randint(1, 2)
            + prose(rng.randrange(3))
        )
    docs, benchmark = (
        table(enumerate(map(" ".join, word_lists)), schema)
        for word_lists, schema in [(texts, DOCS), (items, ITEMS)]
    )
    results = find_leaks(docs, benchmark).collect()
    assert (
        len(results) == len(texts)
        and 100 < sum(row.contaminated for row in results) < 170
        and salted_keys
    )
    for row in results:
        expected = find_contaminated_positions(texts[row.doc_id], items)
        assert [
            pos for leak in row.leaks for pos in range(leak.start, leak.end)
        ] == expected
        assert (row.contaminated, row.leaked_words) == (bool(expected), len(expected))


def test_short_items_match_in_full_allowing_one_mismatch_at_eight_or_more_words(
    table, prose
):
    items = [prose(length) for length in range(1, 13)]
    texts = []
    expected = []
    for item_id, item in enumerate(items):
        for mismatches in [(), *itertools.combinations(range(len(item)), 1), (0, 1)]:
            mutated = [
                "x" if pos in mismatches else word for pos, word in enumerate(item)
            ]
            prefix = prose(len(texts) % 3 * 5)
            texts.append(prefix + mutated + prose(len(texts) % 2))
            expected.append(
                [(len(prefix), len(prefix + item), item_id)]
                if len(mismatches) <= (len(item) >= 8)
                else []
            )
    docs, benchmark = (
        table(enumerate(map(" ".join, word_lists)), schema)
        for word_lists, schema in [(texts, DOCS), (items, ITEMS)]
    )
    assert [
        row.leaks for row in sorted(find_leaks(docs, benchmark).collect())
    ] == expected


def test_handles_edge_case_rows_long_texts_and_column_name_collisions(table, prose):
    item = prose(15)
    leak = ", ".join(item).upper()
    texts = [
        (None, leak),
        (None, "clean"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "fine"),
        (3, "word " * 200_000 + leak),
    ]
    docs = table([(*row, 0) for row in texts], f"{DOCS}, key int")
    benchmark = table([(None, " ".join(item)), (1, None), (2, "")], ITEMS)
    expected = [
        (1, None, 0),
        (2, "", 0),
        (2, "", 0),
        (3, "fine", 0),
        (None, "clean", 0),
    ]
    assert rows(drop_contaminated(docs, benchmark)) == expected
    assert (
        rows(find_leaks(docs, benchmark.limit(0)).select("contaminated"))
        == [(False,)] * 7
    )


def test_benchmark_dump_reports_one_leak_per_item(table, prose):
    items = [" ".join(prose(14)) for _ in range(3000)]
    [result] = find_leaks(
        table([(1, " next ".join(items))], DOCS), table(enumerate(items), ITEMS)
    ).collect()
    assert result.leaks == [
        (15 * item_id, 15 * item_id + 14, item_id) for item_id in range(len(items))
    ]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="No mask survives"):
        OverlapConfig(masks=("111111",))
