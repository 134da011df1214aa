"""Tokenize Arrow batches of text into words and subwords within a task, processing each distinct word once."""

import itertools
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tabmill.arrow import to_vector

_SLICE_BYTES = 1 << 20
_BYTES_PER_ROW = 256


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens: ``codes`` index ``vocabulary``; ``counts`` is the token count per text."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray


class SparseFeatures(NamedTuple):
    """A sparse COO matrix of ``size`` words by hashed features, with one (word, feature) entry per occurrence."""

    size: int
    word: np.ndarray
    feature: np.ndarray

    def per_word(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word."""
        return np.bincount(self.word, weights[self.feature], self.size)

    def per_feature(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """For each feature, sum the values of the words that contain it."""
        return np.bincount(self.feature, values[self.word], num_features)


def batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Split a batch into row slices of about 1 MB to limit task memory use. Always yields at least one slice."""
    sizes = (
        to_vector(pc.binary_length(texts).fill_null(0)).astype(np.int64)
        + _BYTES_PER_ROW
    )
    split_points = np.flatnonzero(np.diff(starts(sizes) // _SLICE_BYTES)) + 1
    return itertools.starmap(
        slice, itertools.pairwise([0, *split_points.tolist(), len(texts)])
    )


def starts(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments (the exclusive prefix sum of ``lengths``)."""
    return np.cumsum(lengths) - lengths


def spans(offsets: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[offset, offset + length)`` for each offset and length."""
    return np.repeat(offsets - starts(lengths), lengths) + np.arange(lengths.sum())


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the last axis. Empty segments sum to 0."""
    sums = np.zeros(
        (*values.shape[:-1], len(lengths)), np.result_type(values, np.int64)
    )
    sums[..., lengths > 0] = np.add.reduceat(
        values, starts(lengths)[lengths > 0], axis=-1, dtype=sums.dtype
    )
    return sums


def tokenize_whitespace(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Null texts produce no tokens."""
    words = _dictionary_encode(pc.ascii_split_whitespace(texts.fill_null("")))
    return _filter_words(words, pc.greater(pc.binary_length(words.vocabulary), 0))


def tokenize_words(texts: pa.Array) -> TokenizedTexts:
    """Extract lowercase, NFC-normalized words: sequences of letters, marks and digits with at least one letter."""
    tokens = tokenize_whitespace(texts)
    normalized = pc.utf8_lower(pc.utf8_normalize(tokens.vocabulary, "NFC"))
    words = _dictionary_encode(pc.split_pattern_regex(normalized, r"[^\pL\pM\pN]+"))
    words = _filter_words(words, pc.match_substring_regex(words.vocabulary, r"\pL"))
    words_per_token = words.counts[tokens.codes]
    codes = words.codes[spans(starts(words.counts)[tokens.codes], words_per_token)]
    return TokenizedTexts(
        words.vocabulary, codes, segment_sums(words_per_token, tokens.counts)
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word's bytes."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_vector(vocabulary.cast(pa.large_binary()))),
        np.uint64,
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_char_ngrams(
    vocabulary: pa.Array, ngram_sizes: Sequence[int], hash_bits: int
) -> SparseFeatures:
    """Hash the character n-grams of each ``<word>`` to ``hash_bits`` bits.

    The angle brackets mark word boundaries, distinguishing prefixes and suffixes from the same n-gram inside a word.
    """
    lengths = to_vector(pc.utf8_length(vocabulary)).astype(np.int64) + 2
    delimited = "<" + "><".join(to_vector(vocabulary)) + ">" if len(vocabulary) else ""
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    word_ids = np.repeat(np.arange(len(vocabulary), dtype=np.int32), lengths)
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(
        len(code_points)
    )
    hashes = np.zeros(len(code_points), np.uint64)
    words = []
    features = []
    for size in range(1, max(ngram_sizes) + 1):
        hashes = (hashes + np.roll(code_points, 1 - size)) * np.uint64(
            0x9E3779B97F4A7C15
        )
        if size in ngram_sizes:
            in_bounds = remaining_chars >= size
            words.append(word_ids[in_bounds])
            features.append((hashes[in_bounds] >> (64 - hash_bits)).astype(np.int32))
    return SparseFeatures(
        len(vocabulary), np.concatenate(words), np.concatenate(features)
    )


def _dictionary_encode(token_lists: pa.Array) -> TokenizedTexts:
    encoded = pc.dictionary_encode(token_lists.flatten())
    counts = to_vector(pc.list_value_length(token_lists)).astype(np.int64)
    return TokenizedTexts(encoded.dictionary, to_vector(encoded.indices), counts)


def _filter_words(words: TokenizedTexts, vocabulary_mask: pa.Array) -> TokenizedTexts:
    token_mask = to_vector(vocabulary_mask)[words.codes]
    return TokenizedTexts(
        words.vocabulary,
        words.codes[token_mask],
        segment_sums(token_mask, words.counts),
    )
