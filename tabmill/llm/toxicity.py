"""Toxicity scoring with averaged subword embeddings and a linear softmax classifier (Joulin et al., 2017).

A word's vector is the mean embedding of its hashed character n-grams, so an unseen misspelling still shares most of
its vector with the original word. A passage's vector is the mean of its word vectors, which a softmax converts to a
probability. A document's score is the maximum over its passages, so long documents do not dilute toxic content.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, make_valid_utf8

from tabmill.arrow import to_vector
from tabmill.functions.columns import col
from tabmill.functions.draws import shuffle_key
from tabmill.llm.columns import restore_columns, stash_columns
from tabmill.llm.samples import sample_by_label
from tabmill.llm.words import (
    tokenize_words,
    segment_sums,
    batch_slices,
    spans,
    starts,
    hash_char_ngrams,
)
from tabmill.scratch import materialized
from tabmill.session import ensure_min_parallelism
from tabmill.sources.stores import Outputs

_NGRAM_SIZES = (3, 4, 5, 6)
_HASH_BITS = 18
_DIMENSIONS = 8
_PASSAGE_WORDS = 64
_STEPS, _LEANING_POWER = 30, 4
# A subword this many times more frequent in toxic texts gets the full learning rate, regardless of other subwords.
_INFORMATIVE_COUNT_RATIO = 20
_EMBEDDING_RATE = 100.0
_OUTPUT_RATE = 0.1
_BIAS_RATE = 1.0


class _Passages:
    """Texts split into passages of near-equal length, with mean pooling from subwords to words to passages."""

    def __init__(self, texts: pa.Array) -> None:
        words = tokenize_words(texts)
        self.codes = words.codes
        self.bags = hash_char_ngrams(words.vocabulary, _NGRAM_SIZES, _HASH_BITS)
        self.subwords = np.maximum(
            np.bincount(self.bags.word, minlength=self.bags.size), 1
        )
        self.per_text = np.maximum(-(-words.counts // _PASSAGE_WORDS), 1)
        word_counts = np.repeat(words.counts, self.per_text)
        passage_counts = np.repeat(self.per_text, self.per_text)
        self.words = (
            word_counts + spans(np.zeros_like(self.per_text), self.per_text)
        ) // passage_counts

    def average(self, values: np.ndarray) -> np.ndarray:
        """Mean-pool subword values into one value per passage."""
        per_word = self.bags.per_word(values) / self.subwords
        return segment_sums(per_word[self.codes], self.words) / np.maximum(
            self.words, 1
        )

    def spread(self, values: np.ndarray) -> np.ndarray:
        """Backpropagate gradients from passages to subwords (the transpose of ``average``)."""
        per_word = np.bincount(
            self.codes,
            np.repeat(values / np.maximum(self.words, 1), self.words),
            self.bags.size,
        )
        return self.bags.per_feature(per_word / self.subwords, 1 << _HASH_BITS)

    def worst(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum passage value for each text."""
        return np.maximum.reduceat(values, starts(self.per_text))


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights: one ``embeddings`` row per hashed subword, and ``output`` and ``bias`` for clean and toxic."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def log_odds(self) -> tuple[np.ndarray, float]:
        """Return the toxic-minus-clean logit for each subword and for the bias.

        Mean pooling is linear, so the output layer can be applied first.
        """
        return self.embeddings @ (self.output[:, 1] - self.output[:, 0]), float(
            self.bias[1] - self.bias[0]
        )

    def save(self, store: Outputs, name: str = "toxicity_model") -> None:
        """Save the model as a table for scoring other corpora."""
        store.save_weights(name, [self.embeddings, self.output, self.bias])

    @classmethod
    def load(cls, store: Outputs, name: str = "toxicity_model") -> "ToxicityModel":
        """Load the latest model saved under ``name``."""
        return cls(*store.load_weights(name))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    sample_rows: int = 4000,
    sample_bytes: int = 6 << 20,
    seed: int = 0,
) -> ToxicityModel:
    """Jointly train the embeddings and softmax on at most ``sample_rows`` full texts and ``sample_bytes`` total bytes.

    ``labels`` maps a subset of ids to 0 or 1; the two classes share the sample limits and are weighted equally. Other
    labels, null ids and empty texts are ignored. If no examples remain, the model scores every text 0.5.
    """
    texts = docs.select(
        col(id_col).alias("id"), col(text_col).cast("string").alias("text")
    )
    labels = labels.select(
        col(id_col).alias("id"), col(label_col).try_cast("double").alias("label")
    )
    labels = labels.distinct().join(texts, "id", "left_semi")
    sort_key = shuffle_key(seed, "id")
    clean, toxic = (
        labels.filter(F.col("label") == label).orderBy(sort_key).limit(sample_rows // 2)
        for label in (0, 1)
    )
    with materialized(texts.join(broadcast(clean.union(toxic)), "id")) as examples:
        sample = sample_by_label(examples, sample_rows, sample_bytes, seed)
    return _train(
        _Passages(sample["text"].combine_chunks()),
        to_vector(sample["label"]).astype(np.int64),
        seed,
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.7,
    text_col: str = "text",
) -> DataFrame:
    """Add ``score`` in [0, 1] and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    The full text is the only model input. Null texts and texts without letters are empty passages, scored by the bias
    alone. Every row is scored, including duplicates. Input columns are preserved unless the outputs overwrite them.
    """
    subword_logits, bias = model.log_odds()

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = (_Passages(texts[batch_slice]) for batch_slice in batch_slices(texts))
        max_logits = np.concatenate(
            [passages.worst(passages.average(subword_logits)) for passages in chunks]
        )
        return pa.array(_toxic_probability(max_logits + bias))

    text = make_valid_utf8(col(text_col).cast("string"))
    scored = stash_columns(
        ensure_min_parallelism(docs), score=arrow_udf(score_batch, "double")(text)
    )
    scored = scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
    return restore_columns(scored, docs, "score", "predicted")


def _toxic_probability(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities with a sigmoid, equivalent to a two-class softmax."""
    return np.exp(log_odds - np.logaddexp(0, log_odds))


def _train(passages: _Passages, labels: np.ndarray, seed: int) -> ToxicityModel:
    """Minimise the cross-entropy of each text's top-scoring passage with AdaGrad, updating all three layers jointly."""
    output = (
        np.random.default_rng(seed).normal(size=(_DIMENSIONS, 2)).astype(np.float32)
    )
    model = ToxicityModel(
        np.zeros((1 << _HASH_BITS, _DIMENSIONS), np.float32),
        output,
        np.zeros(2, np.float32),
    )
    if not len(labels):
        return model
    layers = (model.embeddings, model.output, model.bias)
    rates = (
        _EMBEDDING_RATE
        * _subword_toxicity_weights(passages, labels).astype(np.float32)[:, None],
        _OUTPUT_RATE,
        _BIAS_RATE,
    )
    accumulators = [np.full_like(layer, 1e-18) for layer in layers]
    sample_weights = 1 / np.bincount(labels)[labels]
    class_signs = np.array([-1, 1], np.float32)
    for _ in range(_STEPS):
        subword_logits, bias = model.log_odds()
        logits = passages.average(subword_logits) + bias
        max_logits = passages.worst(logits)
        is_max = logits == np.repeat(max_logits, passages.per_text)
        error = (_toxic_probability(max_logits) - labels) * sample_weights
        passage_grad = is_max * np.repeat(
            error / segment_sums(is_max, passages.per_text), passages.per_text
        )
        subword_grad = passages.spread(passage_grad).astype(np.float32)
        gradients = (
            np.outer(subword_grad, model.output @ class_signs),
            np.outer(subword_grad @ model.embeddings, class_signs),
            error.sum() * class_signs,
        )
        for layer, gradient, rate, accumulator in zip(
            layers, gradients, rates, accumulators, strict=True
        ):
            accumulator += gradient**2
            layer -= rate * gradient / np.sqrt(accumulator)
    return model


def _subword_toxicity_weights(passages: _Passages, labels: np.ndarray) -> np.ndarray:
    """Return a weight in [0, 1] per subword, based on its toxic-to-clean log-count ratio (Wang and Manning, 2012).

    The weight scales the subword's learning rate. With a uniform rate, the many neutral subwords would overfit the
    sample before the few informative ones were learned.
    """
    text_ids = np.repeat(
        np.arange(len(labels)), segment_sums(passages.words, passages.per_text)
    )
    pairs = np.sort(text_ids * passages.bags.size + passages.codes)
    text_ids, word_ids = np.divmod(
        pairs[np.diff(pairs, prepend=-1) > 0], passages.bags.size
    )
    doc_freqs = (
        np.bincount(word_ids[labels[text_ids] == label], minlength=passages.bags.size)
        for label in (0, 1)
    )
    counts = np.array(
        [passages.bags.per_feature(doc_freq, 1 << _HASH_BITS) for doc_freq in doc_freqs]
    )
    totals = counts.sum(axis=1, keepdims=True) + 1
    log_clean, log_toxic = np.log1p(counts * totals.min() / totals)
    log_ratio = np.maximum(log_toxic - log_clean, 0)
    return (
        np.minimum(
            log_ratio / min(log_ratio.max() or 1, np.log(_INFORMATIVE_COUNT_RATIO)), 1
        )
        ** _LEANING_POWER
    )
