"""Finding benchmark passages in training text by spaced seeds, with built-in functions alone.

A seed hashes the words that a fixed mask selects and ignores those in its gaps, so it survives substitutions there.
Every position of every document is hashed under every mask. The positions that pass a fixed-size filter of the
benchmark's seeds are joined with them, carrying only the few words around the hit, on which the overlap is verified.
Short items have masks of their own, which documents are hashed under only if the benchmark has such items.
"""

import itertools
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    array_remove,
    array_size,
    coalesce,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from tabmill.functions.columns import col
from tabmill.llm import sieve
from tabmill.operators.joins import merge
from tabmill.scratch import materialize, workspace
from tabmill.session import can_broadcast, ensure_min_parallelism


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, flag in enumerate(mask) if flag == "1"]


@dataclass(frozen=True)
class OverlapConfig:
    """What counts as a leak: ``words`` consecutive words of a benchmark item with at most ``substitutions`` changed.

    A shorter item must occur whole: with at most one word changed if it has ``tolerant_words`` words, else unchanged.
    Every item counts, even a stock phrase, unless ``min_item_words`` is raised. Words are runs of letters and digits in
    lower case. In a mask, 1 selects a word and 0 ignores it. The masks are checked to hit every possible overlap, so
    none is missed.
    """

    words: int = 13
    substitutions: int = 2
    min_item_words: int = 1
    masks: tuple[str, ...] = ("111111", "11001010011")
    tolerant_words: int = 8
    short_masks: tuple[str, ...] = ("1011111", "1110111", "1111101")

    def __post_init__(self) -> None:
        if not 1 <= self.min_item_words <= self.words:
            raise ValueError(
                "The shortest item must have at least one word, and at most those of an overlap."
            )
        for length in range(self.min_item_words, self.words + 1):
            placements = [
                {start + offset for offset in _mask_offsets(mask)}
                for mask in self.masks_for(length)
                for start in range(length - len(mask) + 1)
            ]
            for changed in itertools.combinations(
                range(length), self.substitutions_for(length)
            ):
                if not any(placement.isdisjoint(changed) for placement in placements):
                    raise ValueError(
                        f"No mask survives substitutions at positions {changed} of {length} words."
                    )

    def substitutions_for(self, length: int) -> int:
        """How many words may differ in an overlap of ``length`` words."""
        if length == self.words:
            return self.substitutions
        return min(self.substitutions, 1) if length >= self.tolerant_words else 0

    def masks_for(self, length: int) -> tuple[str, ...]:
        """The masks that find an overlap of ``length`` words. A short item that cannot differ is hashed whole."""
        if length == self.words:
            return self.masks
        return self.short_masks if self.substitutions_for(length) else ("1" * length,)

    @property
    def reach(self) -> int:
        """How many words before a seed an overlap that holds it can begin."""
        return max(
            length - len(mask)
            for length in range(1, self.words + 1)
            for mask in self.masks_for(length)
        )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs``: its id, ``contaminated``, ``leaked_words`` and ``leaks``.

    ``benchmark`` has ``item_id`` and ``text``. ``leaks`` lists the merged stretches of overlap, each from word
    ``start`` up to ``end``, with the smallest ``item_id`` that it overlaps; ``leaked_words`` is their total length.
    Null and empty texts, on either side, overlap nothing. Null and repeated ids are allowed, and each row is judged by
    its own whole text. Other columns are ignored. An empty benchmark leaves every row clean.
    """
    rows = docs.select(_key(id_col, text_col).alias("key"))
    found = rows.join(
        _find_contaminated_rows(docs, benchmark, overlap, id_col, text_col),
        "key",
        "left",
    )
    leaks = coalesce("leaks", array())
    return found.select(
        F.col("key.id").alias(id_col),
        F.col("leaks").isNotNull().alias("contaminated"),
        aggregate(
            leaks, lit(0), lambda total, leak: total + leak.end - leak.start
        ).alias("leaked_words"),
        leaks.alias("leaks"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``find_leaks`` leaves clean."""
    leaks = _find_contaminated_rows(docs, benchmark, overlap, id_col, text_col)
    return sieve.exact_anti_join(docs, leaks.select("key"), _key(id_col, text_col))


def _key(id_col: str, text_col: str) -> Column:
    return struct(
        col(id_col).alias("id"), xxhash64(col(text_col).cast("string")).alias("version")
    )


def _tokenize(text: Column) -> Column:
    return regexp_extract_all(lower(text.cast("string")), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _explode_seeds(texts: DataFrame, masks: Mapping[str, Column]) -> DataFrame:
    """Add a row with ``position`` and ``seed`` for every place in ``words`` of every mask whose condition holds."""
    position = F.col("position")
    count = array_size("words")
    last = count - min(map(len, masks))
    seeds = [
        when(
            applies & (position + len(mask) <= count),
            xxhash64(
                lit(mask),
                *(get("words", position + offset) for offset in _mask_offsets(mask)),
            ),
        )
        for mask, applies in masks.items()
    ]
    positions = texts.withColumn(
        "position", explode(when(last >= 0, sequence(lit(0), last)))
    )
    return positions.withColumn("seed", explode(array(*seeds))).filter(
        "seed is not null"
    )


def _context_window(overlap: OverlapConfig) -> Column:
    """The ``words`` that an overlap around ``position`` can cover, of which ``before`` precede it."""
    before = least("position", lit(overlap.reach))
    words = F.slice("words", F.col("position") - before + 1, before + overlap.words)
    return struct(before.alias("before"), words.alias("words"))


def _required_masks(items: DataFrame, overlap: OverlapConfig) -> dict[str, Column]:
    """The masks that find ``items``, each with the condition on the ``length`` of the items that it serves."""
    served: dict[str, list[int]] = {}
    for length in sorted(
        row.length for row in items.select("length").distinct().collect()
    ) or [overlap.words]:
        for mask in overlap.masks_for(length):
            served.setdefault(mask, []).append(length)
    return {mask: F.col("length").isin(lengths) for mask, lengths in served.items()}


def _find_contaminated_rows(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig,
    id_col: str,
    text_col: str,
) -> DataFrame:
    """The ``key`` and ``leaks`` of the contaminated rows."""
    items = benchmark.select("item_id", _tokenize(F.col("text")).alias("words"))
    items = items.filter(array_size("words") >= overlap.min_item_words)
    items = items.withColumn("length", least(array_size("words"), lit(overlap.words)))
    masks = _required_masks(items, overlap)
    items = _explode_seeds(items, masks)
    # Items that share a template collapse to one row per seed, so a hit does not multiply with them.
    items = items.groupBy("seed", _context_window(overlap).alias("item"), "length").agg(
        F.min("item_id").alias("item_id")
    )

    texts = ensure_min_parallelism(
        docs.select(_key(id_col, text_col).alias("key"), col(text_col).alias("text"))
    )
    with workspace(docs.sparkSession) as store:
        index = store(items)
        seeds = _explode_seeds(
            texts.select("key", _tokenize(F.col("text")).alias("words")),
            dict.fromkeys(masks, lit(True)),
        )
        hits = sieve.bloom_semi_join(seeds, index.select("seed"), "seed")
        hits = hits.select(
            "key", "position", "seed", _context_window(overlap).alias("text")
        )
        # An index that is too large to broadcast needs the hits twice: to find the hot seeds, and to join them salted.
        hits = merge(
            hits if can_broadcast(index) else store(hits),
            index,
            ["seed"],
            nulls_match=False,
        )
        return materialize(_merge_spans(_verify_hits(hits, overlap)))


def _verify_hits(hits: DataFrame, overlap: OverlapConfig) -> DataFrame:
    """Keep the hits that lie in a true overlap, and add the ``start`` and ``end`` of the words that overlaps cover."""
    text = F.col("text")
    item = F.col("item")
    length = F.col("length")
    allowed = get(
        lit([overlap.substitutions_for(words) for words in range(overlap.words + 1)]),
        length,
    )

    def agrees(back: Column) -> Column:
        ours, theirs = (
            F.slice(side.words, side.before - back + 1, length) for side in (text, item)
        )
        fits = (
            least(*(size(side.words) - side.before for side in (text, item))) + back
            >= length
        )
        return fits & (
            size(array_remove(zip_with(ours, theirs, lambda a, b: a == b), True))
            <= allowed
        )

    agreeing = F.filter(sequence(lit(0), least(text.before, item.before)), agrees)
    # Exploding a list of one keeps the optimizer from evaluating the comparison again for the filter.
    checked = hits.withColumn("backs", explode(array(agreeing))).filter(
        size("backs") > 0
    )
    first = F.col("position") - array_max("backs")
    last = F.col("position") - array_min("backs")
    return checked.withColumns({"start": first, "end": last + length})


def _merge_spans(stretches: DataFrame) -> DataFrame:
    """Per ``key``, its ``leaks`` in order. A leak opens at each stretch that no earlier one reaches into."""
    widest = F.max("end").alias("end"), F.min("item_id").alias("item_id")
    in_order = Window.partitionBy("key").orderBy("start")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opened = (
        stretches.groupBy("key", "start")
        .agg(*widest)
        .withColumn("opens", F.col("start") >= reached)
    )
    numbered = opened.withColumn(
        "leak",
        count_if("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)),
    )
    leaks = numbered.groupBy("key", "leak").agg(F.min("start").alias("start"), *widest)
    return leaks.groupBy("key").agg(
        sort_array(collect_list(struct("start", "end", "item_id"))).alias("leaks")
    )
