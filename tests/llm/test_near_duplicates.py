"""Tests for near-duplicate clustering against brute force, and for HyperMinHash accuracy guarantees."""

import itertools
import random

import numpy as np
import pyarrow as pa
import pytest

from tabmill.llm import hyperminhash, near_duplicates
from tabmill.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from tests.compare import rows

DOCS_SCHEMA = "doc_id long, text string"


def brute_force_clusters(texts, shingle_size, threshold_pct):
    words = {key: text.split() for key, text in texts.items()}
    shingles = {
        key: set(zip(*(tokens[offset:] for offset in range(shingle_size))))
        for key, tokens in words.items()
    }
    labels = {key: key for key in shingles}
    for left, right in itertools.combinations(shingles, 2):
        if 100 * len(shingles[left] & shingles[right]) >= threshold_pct * len(
            shingles[left] | shingles[right]
        ):
            low, high = sorted((labels[left], labels[right]))
            labels = (
                labels
                if low == high
                else {
                    key: low if label == high else label
                    for key, label in labels.items()
                }
            )
    return [
        (key, len(shingles[key]), labels[key], labels[key] == key)
        for key in sorted(shingles)
    ]


def random_hash_set(rng, size):
    return np.sort(rng.integers(0, 2**64, size, np.uint64))


@pytest.mark.parametrize("size", [20, 400, 5000])
def test_jaccard_estimates_are_unbiased_and_within_expected_standard_error(size):
    rng = np.random.default_rng(0)
    shifts = np.array([0, size // 10, size // 2, size])
    estimates = []
    for _ in range(200):
        hashes = rng.permutation(random_hash_set(rng, 2 * size))
        registers = hyperminhash.sketch(
            [np.sort(hashes[shift : shift + size]) for shift in shifts]
        )
        estimates.append(
            hyperminhash.estimate_jaccard(
                registers[0], size, registers, np.full(4, size)
            )[0]
        )
    expected = (size - shifts) / (size + shifts)
    np.testing.assert_allclose(np.mean(estimates, axis=0), expected, atol=0.007)
    assert (
        np.std(estimates, axis=0)
        < 1.15 * np.sqrt(expected * (1 - expected) / hyperminhash.BUCKETS) + 0.002
    ).all()


def test_disjoint_sets_match_expected_collision_rate():
    rng = np.random.default_rng(1)
    registers = hyperminhash.sketch([random_hash_set(rng, 5000) for _ in range(400)])
    observed = (registers[:200, None] == registers[200:]).sum(axis=2).mean()
    np.testing.assert_allclose(
        observed, hyperminhash.expected_collisions(5000, np.array([5000])), rtol=0.1
    )


def test_distinct_single_word_texts_have_distinct_lsh_bands():
    registers = hyperminhash.sketch(
        hyperminhash.shingle_sets(pa.array(map(str, range(500))), 5)
    )
    assert (
        len(np.unique(registers[:, : hyperminhash.band_width(0.8, 3e-6)], axis=0))
        == 500
    )


def test_clusters_match_brute_force_with_skewed_buckets(table, prose, salted_keys):
    rng = random.Random(3)
    base = prose(150)
    template = prose(130)
    texts = []
    for _ in range(150):
        edited = list(base)
        for position in rng.sample(range(0, 150, 5), rng.randint(1, 7)):
            edited[position] = rng.choice(["the", "of"])
        texts.append(edited)
    texts += [template + prose(30) for _ in range(40)]
    chain_words = prose(260)
    texts += [chain_words[start : start + 200] for start in range(0, 60, 10)] + [
        texts[0]
    ] * 50
    texts = dict(
        zip(rng.sample(range(1000), len(texts)), map(" ".join, texts), strict=True)
    )
    expected = brute_force_clusters(texts, 3, 85)
    clusters_df = find_duplicate_clusters(
        table(texts.items(), DOCS_SCHEMA),
        SimilarityConfig(3, 0.85, block_shingles=8192),
    )
    assert rows(clusters_df) == expected and 45 < sum(row[3] for row in expected) < 150
    assert salted_keys >= {"digest", "bucket", "hub", "best"}


def test_large_near_duplicate_or_template_groups_need_no_cross_block_pass(
    table, prose, monkeypatch
):
    assignment_counts = []
    original_fn = near_duplicates._seats_across_blocks

    def counting_spy(*args):
        assignments_df = original_fn(*args)
        assignment_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(near_duplicates, "_seats_across_blocks", counting_spy)
    base, template = prose(200), prose(150)
    texts = [base + prose(1) for _ in range(200)] + [
        template + prose(45) for _ in range(200)
    ]
    clusters_df = find_duplicate_clusters(
        table(enumerate(map(" ".join, texts)), DOCS_SCHEMA),
        SimilarityConfig(block_shingles=8192),
    )
    assert clusters_df.filter("kept").count() == 201 and assignment_counts == [0]


def test_deduplicates_at_exact_threshold_and_preserves_edge_case_rows(table, prose):
    words, other_words = prose(24), prose(25)
    texts = [words, words[:20], other_words, other_words[:20]]
    docs = [(doc_id, " ".join(text), doc_id) for doc_id, text in enumerate(texts)]
    edge_cases = [
        (None, docs[0][1], 7),
        (5, None, 8),
        (6, "", None),
        (7, "", 9),
        docs[0],
        docs[1],
    ]
    deduplicated_df = drop_near_duplicates(
        table(docs + edge_cases, f"{DOCS_SCHEMA}, id long")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "id"]
    assert [row[0] for row in rows(deduplicated_df)] == [0, 0, 2, 3, 5, 6, 7, None]
