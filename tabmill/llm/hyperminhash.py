"""HyperMinHash sketches of word shingles (Yu and Weber, 2017).

The leading bits of a shingle's hash select one of 256 buckets. Each bucket's 16-bit register stores the minimum hash in
floating-point form: 5 bits for the leading zero count and 10 for the mantissa. The remaining bit flags an empty bucket
that was filled from another by densification (Shrivastava, 2017), so that LSH banding also works for short texts.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabmill.llm.words import mix64, tokenize_whitespace, starts, hash_words

_BUCKET_BITS = 8
_ZERO_COUNTS = 32
_MANTISSA_BITS = 10
_DENSIFIED_FLAG = 1 << 15

BUCKETS = 1 << _BUCKET_BITS
REGISTER_DTYPE = np.dtype("<u2")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles, after ASCII lowercasing.

    A text with fewer than ``width`` words yields a single shingle of all its words; a text with no words yields none.
    """
    words = tokenize_whitespace(pc.ascii_lower(texts))
    shingles = hashes = hash_words(words.vocabulary)[words.codes]
    remaining_words = np.repeat(np.cumsum(words.counts), words.counts) - np.arange(
        len(hashes)
    )
    for offset in range(1, width):
        shingles = np.where(
            remaining_words > offset,
            mix64(shingles) + np.roll(hashes, -offset),
            shingles,
        )
    shingles = mix64(shingles)
    counts = np.maximum(words.counts - width + 1, np.minimum(words.counts, 1))
    sorted_shingles = (
        np.sort(shingles[start : start + count])
        for start, count in zip(starts(words.counts), counts)
    )
    return [values[_is_run_start(values)] for values in sorted_shingles]


def sketch(sets: list[np.ndarray]) -> np.ndarray:
    """Build HyperMinHash sketches, with one row of registers per sorted hash set."""
    sizes = np.array([len(values) for values in sets])
    hashes = np.concatenate(sets)
    flat_indices = np.repeat(np.arange(len(sets)) * BUCKETS, sizes) + (
        hashes >> (64 - _BUCKET_BITS)
    ).astype(np.int64)
    is_min = _is_run_start(flat_indices)
    minima = np.zeros((len(sets), BUCKETS), np.uint64)
    filled = np.zeros((len(sets), BUCKETS), bool)
    minima.flat[flat_indices[is_min]], filled.flat[flat_indices[is_min]] = (
        hashes[is_min],
        True,
    )

    fraction = (minima << _BUCKET_BITS >> 11) / 2.0**53
    mantissa, exponent = np.frexp(np.maximum(fraction, 2.0**-_ZERO_COUNTS))
    registers = (-exponent << _MANTISSA_BITS) + (
        (2 * mantissa - 1) * 2**_MANTISSA_BITS
    ).astype(np.int32)

    rows, buckets = np.nonzero(~filled & (sizes > 0)[:, None])
    donor_hashes = minima[rows, _find_donor_buckets(filled, rows, buckets)]
    registers[rows, buckets] = (
        mix64(donor_hashes + buckets.astype(np.uint64)) >> 49 | _DENSIFIED_FLAG
    )
    return registers.astype(REGISTER_DTYPE)


def estimate_jaccard(
    registers: np.ndarray,
    size: int,
    other_registers: np.ndarray,
    other_sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the Jaccard similarity between one non-empty set and each of several others.

    Returns the estimates and the number of buckets used for each. Short registers can also match by chance, so the
    number of collisions expected for the set sizes is subtracted.
    """
    filled = registers < _DENSIFIED_FLAG
    n_matches = np.count_nonzero((other_registers == registers) & filled, axis=1)
    n_buckets = np.count_nonzero((other_registers < _DENSIFIED_FLAG) | filled, axis=1)
    collisions = expected_collisions(size, other_sizes)
    return np.clip((n_matches - collisions) / (n_buckets - collisions), 0, 1), n_buckets


def expected_collisions(size: int, other_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between two disjoint sets of the given sizes."""
    bin_edges = 2.0 ** -np.arange(_ZERO_COUNTS + 1)
    min_hash_probs = np.diff(np.exp(-np.outer(size + other_sizes, bin_edges) / BUCKETS))
    return (
        size
        / (size + other_sizes)
        * other_sizes
        * (min_hash_probs @ bin_edges[1:])
        / 2**_MANTISSA_BITS
    )


def may_reach_threshold(
    estimates: np.ndarray, n_buckets: np.ndarray, threshold: float, miss_rate: float
) -> np.ndarray:
    """Check whether each pair's true similarity could reach ``threshold``, using the Chernoff bound.

    Returns False where a pair at the threshold would get an estimate this low with probability below ``miss_rate``.
    """
    observed = np.clip(estimates, 1e-9, 1 - 1e-9)
    expected = min(threshold, 1 - 1e-9)
    kl_divergence = observed * np.log(observed / expected) + (1 - observed) * np.log(
        (1 - observed) / (1 - expected)
    )
    return (observed >= expected) | (n_buckets * kl_divergence <= -math.log(miss_rate))


def band_width(threshold: float, miss_rate: float) -> int:
    """Return the widest LSH band, in registers, whose false negative rate at ``threshold`` is at most ``miss_rate``."""
    widths = range(1, BUCKETS + 1)
    return max(
        (
            width
            for width in widths
            if (1 - threshold**width) ** (BUCKETS // width) <= miss_rate
        ),
        default=1,
    )


def _is_run_start(values: np.ndarray) -> np.ndarray:
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def _find_donor_buckets(
    filled: np.ndarray, rows: np.ndarray, buckets: np.ndarray
) -> np.ndarray:
    """Find a donor for each empty bucket by probing for the first filled bucket in the same row.

    The probe order is pseudorandom and depends only on the bucket index.
    """
    probe_orders = np.argsort(
        mix64(np.arange(BUCKETS**2, dtype=np.uint64)).reshape(BUCKETS, BUCKETS)
    ).T
    donors = np.zeros(len(rows), np.int64)
    pending = np.arange(len(rows))
    for probes in probe_orders:
        donors[pending] = candidates = probes[buckets[pending]]
        pending = pending[~filled[rows[pending], candidates]]
        if not len(pending):
            break
    return donors
