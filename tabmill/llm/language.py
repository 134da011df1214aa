"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its hashed prefixes, suffixes and inner character n-grams, plus its membership in each language's
lexicon. Learned transitions resolve ambiguous words from context while still detecting real language switches. Labels
are only available per document, so training splices runs of words into synthetic code-switched text.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from tabmill.arrow import to_vector
from tabmill.functions.columns import col
from tabmill.llm.columns import restore_columns, stash_columns
from tabmill.llm.crf import forward_backward
from tabmill.llm.samples import sample_by_label
from tabmill.llm.words import (
    SparseFeatures,
    TokenizedTexts,
    tokenize_words,
    segment_sums,
    batch_slices,
    spans,
    starts,
    hash_char_ngrams,
)
from tabmill.session import ensure_min_parallelism
from tabmill.sources.stores import Outputs
from tabmill.sources.tables import literal_table

UNDETERMINED = "und"

_NGRAM_SIZES, _HASH_BITS = (1, 2, 3, 4), 16
_LEXICON_WORDS = 500
_MEAN_RUN_WORDS = 24
_SEQUENCE_WORDS = 256
_BATCH_WORDS = 8192
_LEAST_STEPS = 60
_LEARNING_RATE = 0.1
_TRANSITION_RATE = 0.5
_RESULT_SCHEMA = (
    "lang_pred string, score double, lang_runs array<struct<lang string, words long>>"
)
_MODEL_SCHEMA = "language string, lexicon array<string>, weights array<double>, transitions array<double>"


@dataclass(frozen=True)
class LanguageModel:
    """A CRF with a lexicon and a row of feature ``weights`` per language, and ``transitions`` between languages."""

    languages: list[str]
    lexicons: list[pa.Array]
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, vocabulary: pa.Array) -> SparseFeatures:
        """Extract hashed affix and n-gram features, followed by one membership feature per lexicon."""
        ngrams = hash_char_ngrams(vocabulary, _NGRAM_SIZES, _HASH_BITS)
        lexicon_ids, word_ids = np.nonzero(
            [to_vector(pc.is_in(vocabulary, lexicon)) for lexicon in self.lexicons]
        )
        return SparseFeatures(
            ngrams.size,
            np.append(ngrams.word, word_ids),
            np.append(ngrams.feature, lexicon_ids + (1 << _HASH_BITS)),
        )

    def scores(self, features: SparseFeatures) -> np.ndarray:
        """Compute the emission score for each language and word, ignoring context."""
        return np.array([features.per_word(row) for row in self.weights])

    def marginals(self, words: TokenizedTexts) -> np.ndarray:
        """Compute the marginal probability of each language at each word, given the full text."""
        scores = self.scores(self.features(words.vocabulary))
        return forward_backward(
            scores.take(words.codes, axis=1), self.transitions, _text_start_mask(words)
        ).marginals()

    def save(self, outputs: Outputs, name: str = "language_model") -> None:
        """Save the model as a table with one row per language, for reuse on unlabelled corpora."""
        lexicons = [lexicon.to_pylist() for lexicon in self.lexicons]
        rows = zip(
            self.languages, lexicons, self.weights, self.transitions, strict=True
        )
        outputs.write(name, literal_table(outputs.spark, rows, _MODEL_SCHEMA))

    @classmethod
    def load(cls, outputs: Outputs, name: str = "language_model") -> "LanguageModel":
        """Load the latest model saved under ``name``."""
        languages, lexicons, *matrices = (
            outputs.read(name).toArrow().sort_by("language").columns
        )
        weights, transitions = (
            np.array([to_vector(row.values) for row in matrix]) for matrix in matrices
        )
        return cls(
            languages.to_pylist(),
            [lexicon.values for lexicon in lexicons],
            weights,
            transitions,
        )


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    sample_rows: int = 2000,
    sample_bytes: int = 3 << 20,
    seed: int = 0,
) -> LanguageModel:
    """Fit the CRF by maximising the conditional likelihood on a sample of untruncated texts.

    The sample is limited to ``sample_rows`` texts and ``sample_bytes`` bytes in total. Both limits are split equally
    across languages, so raise them if there are many. Rows with a null label or no letters are ignored; if no rows
    remain, the model has no languages.
    """
    examples = docs.select(
        col(lang_col).cast("string").alias("label"),
        col(text_col).cast("string").alias("text"),
    )
    sample = sample_by_label(examples, sample_rows, sample_bytes, seed)
    words = tokenize_words(sample["text"].combine_chunks())
    languages, labels = np.unique(
        to_vector(sample["label"])[words.counts > 0], return_inverse=True
    )
    labels, num_languages = np.repeat(labels, words.counts[words.counts > 0]), len(
        languages
    )

    lexicons = [
        _most_frequent_words(words.vocabulary, words.codes[labels == label])
        for label in range(num_languages)
    ]
    weights = np.zeros((num_languages, (1 << _HASH_BITS) + num_languages))
    transitions = np.zeros((num_languages, num_languages))
    model = LanguageModel(languages.tolist(), lexicons, weights, transitions)
    if num_languages > 1:
        _train(model, words, labels, np.random.default_rng(seed))
    return model


def identify_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``lang_runs`` columns, predicted from the full text and no other column.

    ``lang_pred`` is the language with the largest expected share of the words, with ties broken by name, and
    ``score`` is that share. ``lang_runs`` run-length encodes each word's most likely language in text order, as
    ``lang`` and ``words``. Null text, text without letters, or a model with no languages yields ``und``, 0 and no runs.
    Every row gets a result, including duplicates. Input columns are preserved unless a result column replaces them.
    """

    def predict_language(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _label_texts(model, texts[batch_slice])
                for batch_slice in batch_slices(texts)
            ]
        )

    prediction = arrow_udf(predict_language, f"struct<{_RESULT_SCHEMA}>")(
        make_valid_utf8(col(text_col).cast("string"))
    )
    labelled = stash_columns(ensure_min_parallelism(docs), found=prediction).select(
        "*", "found.*"
    )
    return restore_columns(labelled, docs, "lang_pred", "score", "lang_runs")


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: list[str] | None = None,
    min_score: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all the model's) with a score of at least ``min_score``."""
    labelled = identify_language(stash_columns(docs, text=col(text_col)), model)
    is_target_language = F.col("lang_pred").isin(
        model.languages if languages is None else languages
    )
    return restore_columns(
        labelled.filter(is_target_language & (F.col("score") >= min_score)), docs
    )


def _text_start_mask(words: TokenizedTexts) -> np.ndarray:
    is_start = np.zeros(len(words.codes), bool)
    is_start[starts(words.counts)[words.counts > 0]] = True
    return is_start


def _most_frequent_words(vocabulary: pa.Array, codes: np.ndarray) -> pa.Array:
    unique_codes, counts = np.unique(codes, return_counts=True)
    order = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
    # Exclude words seen only once or twice: they would leak their own label and inflate the lexicon feature's weight.
    return vocabulary.take(unique_codes[order][counts[order] > 2])


def _simulate_code_switching(
    num_words: int, min_positions: int, rng: np.random.Generator
) -> np.ndarray:
    """Return at least ``min_positions`` word positions from full epochs, each split into short, shuffled runs."""
    epochs = []
    for _ in range(-(-min_positions // num_words)):
        run_starts = np.union1d(
            0, np.flatnonzero(rng.random(num_words) < 1 / _MEAN_RUN_WORDS)
        )
        order = rng.permutation(len(run_starts))
        epochs.append(
            spans(run_starts[order], np.diff(run_starts, append=num_words)[order])
        )
    return np.concatenate(epochs)


def _train(
    model: LanguageModel,
    words: TokenizedTexts,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    """Train the model in place with AdaGrad, using expected minus observed feature counts as the gradient."""
    batch_words = min(_BATCH_WORDS, len(labels))
    positions = _simulate_code_switching(len(labels), _LEAST_STEPS * batch_words, rng)
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for batch in np.array_split(positions, len(positions) // batch_words):
        unique_codes, codes = np.unique(words.codes[batch], return_inverse=True)
        features, is_start = (
            model.features(words.vocabulary.take(unique_codes)),
            np.arange(len(batch)) % _SEQUENCE_WORDS == 0,
        )
        posterior = forward_backward(
            model.scores(features)[:, codes], model.transitions, is_start
        )
        one_hot = np.eye(len(model.languages))[:, labels[batch]]

        residuals = [np.bincount(codes, row) for row in posterior.marginals() - one_hot]
        gradient = np.array(
            [features.per_feature(row, model.weights.shape[1]) for row in residuals]
        )
        _adagrad_step(model.weights, gradient, weight_accumulator, _LEARNING_RATE)
        gradient = (
            posterior.expected_transitions(model.transitions, is_start)
            - one_hot[:, :-1] @ (one_hot * ~is_start)[:, 1:].T
        )
        _adagrad_step(
            model.transitions, gradient, transition_accumulator, _TRANSITION_RATE
        )


def _adagrad_step(
    parameters: np.ndarray,
    gradient: np.ndarray,
    accumulator: np.ndarray,
    learning_rate: float,
) -> None:
    accumulator += gradient**2
    parameters -= learning_rate * gradient / np.sqrt(accumulator)


def _label_texts(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    words = tokenize_words(
        texts if model.languages else pa.nulls(len(texts), pa.string())
    )
    marginals = model.marginals(words) if model.languages else np.zeros((1, 0))
    names = pa.array([*model.languages, UNDETERMINED])
    shares = segment_sums(marginals, words.counts) / np.maximum(words.counts, 1)
    text_labels = np.where(
        words.counts > 0, shares.argmax(axis=0), len(model.languages)
    )

    word_labels = marginals.argmax(axis=0)
    run_starts = np.flatnonzero(
        _text_start_mask(words) | (word_labels != np.roll(word_labels, 1))
    )
    run_lengths = np.diff(run_starts, append=len(word_labels))
    runs = pa.StructArray.from_arrays(
        [names.take(word_labels[run_starts]), run_lengths], ["lang", "words"]
    )
    offsets = np.append(
        np.searchsorted(run_starts, starts(words.counts)), len(run_starts)
    ).astype(np.int32)
    columns = [
        names.take(text_labels),
        np.minimum(shares.max(axis=0), 1),
        pa.ListArray.from_arrays(offsets, runs),
    ]
    return pa.StructArray.from_arrays(columns, ["lang_pred", "score", "lang_runs"])
