"""Licence detection by canonical text digest, using only built-in Spark functions.

Canonicalisation ignores differences that do not change a licence: case, spacing, punctuation, list markers, copyright
lines and equivalent spellings. The SHA-256 of the result is hash-joined with the digests of known texts. A match on the
full document takes precedence, falling back to complete paragraphs and lines, since a notice usually stands alone in a
longer text. File headers cover several paragraphs or lines, so spans that start with a known prefix are also hashed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    coalesce,
    collect_set,
    concat,
    contains,
    element_at,
    explode,
    flatten,
    get,
    lit,
    lower,
    map_from_arrays,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from tabmill.functions.columns import col
from tabmill.llm.known_licences import EQUIVALENT_SPELLINGS, known_licences
from tabmill.scratch import materialize
from tabmill.session import ensure_min_parallelism

_SCOPES = ("text", "paragraph", "line")
_PREFIX_CHARS = 12
# Strict upper bound on how much equivalent spellings can lengthen a text relative to its canonical form.
_MAX_LENGTH_RATIO = 1.5
_DECORATION_PATTERN = r"[^\p{L}\p{N}\n©(]*+"
_COPYRIGHT_MARKER_PATTERN = r"(?:\(c\)|©|\d{4}|[<\[{]y)"
_COPYRIGHT_LINE_PATTERN = rf"(?:copyright[ \t:]*{_COPYRIGHT_MARKER_PATTERN}|\(c\)[ \t]*(?:\d{{4}}|copyright)|©)[^\n]*"
_LIST_MARKER_PATTERN = r"\(?(?:\d{1,2}|[a-z]|[ivx]{2,4})[.)][ \t]++(?=\S)"


def scan_licences(
    docs: DataFrame,
    known: DataFrame | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each document's id, ``canonical_digest``, sorted matching ``licences`` and widest matching ``scope``.

    ``known`` is a lookup table in the format ``licence_digests`` accepts, and defaults to ``known_licences``. The scope
    is ``text``, ``paragraph`` or ``line``; a full-document match excludes narrower ones. Matching is exact, so modified
    wording or a mere mention of a licence yields an empty list and a null scope. So do empty and null texts; null text
    also has a null digest. Null ids are allowed, and rows are deduplicated by id and canonical text. Other columns are
    ignored, and empty input returns no rows.

    A known text can also match any number of consecutive, complete paragraphs or lines. A digest-only licence has no
    prefix to search for, so it only matches a full document, a single paragraph or a single line.
    """
    known = known_licences(docs.sparkSession) if known is None else known
    # Materialize the lookup table so that Spark knows its size and only broadcasts it if it is small enough.
    known_digests = materialize(licence_digests(known))

    texts = ensure_min_parallelism(
        docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    )
    texts = texts.withColumn("text", _normalise_text(F.col("text"))).withColumn(
        "canonical_digest", _digest(F.col("text"))
    )
    paragraphs = when(contains("text", lit("\n\n")), split("text", "\n\n"))
    parts = [
        array_remove(segments, "") for segments in (paragraphs, split("text", "\n"))
    ]
    scopes = texts.select(
        "id",
        "canonical_digest",
        posexplode(array(lit(None), *parts)).alias("scope", "parts"),
    )
    part_digests = concat(
        transform("parts", _digest),
        _candidate_span_digests(F.col("parts"), _collect_known_prefixes(known)),
    )
    candidate_digests = when(F.col("scope") == 0, array("canonical_digest")).otherwise(
        part_digests
    )
    candidates = scopes.select(
        "id", "canonical_digest", "scope", explode(candidate_digests).alias("digest")
    )

    matches = candidates.join(known_digests, "digest", "left").filter(
        "scope = 0 or licence is not null"
    )
    doc_matches = matches.groupBy("id", "canonical_digest").agg(
        collect_set(when(F.col("scope") == 0, F.col("licence"))).alias("whole"),
        collect_set("licence").alias("anywhere"),
        F.min(when(F.col("licence").isNotNull(), F.col("scope"))).alias("scope"),
    )
    licences = sort_array(
        when(F.col("scope") == 0, F.col("whole")).otherwise(F.col("anywhere"))
    )
    result = doc_matches.select(
        "id", "canonical_digest", licences, get(lit(list(_SCOPES)), "scope")
    )
    return result.toDF(id_col, "canonical_digest", "licences", "scope")


def licence_digests(known: DataFrame) -> DataFrame:
    """Return distinct (``licence``, ``digest``) pairs from rows with a ``licence`` and a ``text``, ``digest`` or both.

    An explicit digest takes precedence. Rows without one are dropped if their text is null or has no letters or digits.
    """
    text, explicit_digest = (
        F.col(name) if name in known.columns else lit(None).cast("string")
        for name in ("text", "digest")
    )
    normalised = known.select(
        "licence", explicit_digest.alias("given"), _normalise_text(text).alias("unit")
    )
    digest = coalesce(
        "given", when(F.col("unit").rlike(r"[^\n]"), _digest(F.col("unit")))
    )
    return (
        normalised.select("licence", digest.alias("digest"))
        .filter("digest is not null")
        .distinct()
    )


def _collect_known_prefixes(known: DataFrame) -> dict[str, int]:
    """Map equal-width prefixes of the known texts to the maximum length of a matching text, in characters."""
    if "text" not in known.columns:
        return {}
    texts = known.select(
        _canonicalise(_normalise_text(F.col("text"))).alias("text")
    ).filter("text != ''")
    max_lengths = (
        texts.groupBy(substring("text", 1, _PREFIX_CHARS))
        .agg(F.max(F.length("text")))
        .collect()
    )
    width = min((len(prefix) for prefix, _ in max_lengths), default=0)
    prefix_limits = {}
    for prefix, length in max_lengths:
        prefix_limits[prefix[:width]] = max(
            prefix_limits.get(prefix[:width], 0), int(length * _MAX_LENGTH_RATIO)
        )
    return prefix_limits


def _candidate_span_digests(parts: Column, prefix_limits: dict[str, int]) -> Column:
    """Hash the spans of consecutive ``parts`` that start with a known prefix, up to that prefix's length limit."""
    if not prefix_limits:
        return array()
    width = len(next(iter(prefix_limits)))
    lookahead = int(width * _MAX_LENGTH_RATIO) + max(map(len, EQUIVALENT_SPELLINGS))
    limits = map_from_arrays(
        lit(list(prefix_limits)), lit(list(prefix_limits.values()))
    )

    def concat_parts(start: Column, count: Column | int) -> Column:
        return array_join(F.slice(parts, start, count), "")

    def get_prefix(start: Column) -> Column:
        return substring(
            _canonicalise(substring(concat_parts(start, lookahead), 1, lookahead)),
            1,
            width,
        )

    def extend_span(acc: Column, part: Column) -> Column:
        extended = struct(
            (acc.room - F.length(part)).alias("room"), (acc.taken + 1).alias("taken")
        )
        return when(acc.room > 0, extended).otherwise(acc)

    def hash_spans(start: Column) -> Column:
        max_chars = element_at(limits, get_prefix(start))
        initial = struct(max_chars.alias("room"), lit(0).alias("taken"))
        max_parts = aggregate(
            F.slice(parts, start, max_chars), initial, extend_span
        ).taken
        return transform(
            sequence(lit(1), max_parts),
            lambda count: _digest(concat_parts(start, count)),
        )

    positions = transform(parts, lambda _, index: index + 1)
    return flatten(
        transform(
            F.filter(positions, lambda start: get_prefix(start).isin(*prefix_limits)),
            hash_spans,
        )
    )


def _normalise_text(text: Column) -> Column:
    """Lowercase the text, strip copyright lines and list markers, and keep only letters, digits and line breaks."""
    text = concat(lit("\n"), lower(text))
    text = regexp_replace(
        text,
        rf"\n{_DECORATION_PATTERN}(?:{_COPYRIGHT_LINE_PATTERN}|{_LIST_MARKER_PATTERN})",
        "\n",
    )
    return regexp_replace(
        replace(text, lit(" & "), lit("and")), r"[^\p{L}\p{N}\n]+", ""
    )


def _canonicalise(squeezed: Column) -> Column:
    canonical = replace(squeezed, lit("\n"), lit(""))
    for variant, standard in EQUIVALENT_SPELLINGS.items():
        canonical = replace(
            canonical, lit(variant.replace(" ", "")), lit(standard.replace(" ", ""))
        )
    return canonical


def _digest(squeezed: Column) -> Column:
    return sha2(_canonicalise(squeezed), 256)
