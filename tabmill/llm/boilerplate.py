"""Dropping the lines that a site repeats on too many of its pages, with built-in functions alone.

Menus and footers are frequent on their own site and may be rare everywhere else, so a line is judged by the share of
its host's pages that hold it. Only hashes are counted, in part before the shuffle. A host cannot have more boilerplate
lines than its mean lines per page over the ratio, so its list is small however many pages the host has. The page
totals also tell the joins which hosts to salt.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    call_function,
    ceil,
    coalesce,
    collect_list,
    explode,
    get,
    lit,
    log2,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tabmill.functions.columns import ColumnLike, col
from tabmill.llm.columns import restore_columns, stash_columns
from tabmill.operators import joins
from tabmill.scratch import materialize, workspace

_HOST_PATTERN = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]/]*\]|[^/?#:\s]*[^/?#:.\s])"
_INVISIBLE_HTML_PATTERN = r"<(?si:(script|style|title|template|noscript)\b.*?(?:</\1\s*>|\z)|!--.*?(?:-->|\z))"
# The HTML elements that begin a new line.
_BLOCK_TAGS = (
    "address article aside blockquote body br caption dd div dl dt figcaption figure footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol option p pre section table td th tr ul"
).split()
# Common HTML character references. The ampersand comes last, so that nothing is decoded twice.
_HTML_ENTITIES = {
    "&nbsp;": " ",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&lt;": "<",
    "&gt;": ">",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def extract_host(url: ColumnLike) -> Column:
    """The host of an address in lower case, without user, port or final dot; null if it has none."""
    return nullif(lower(regexp_extract(col(url), _HOST_PATTERN, 1)), lit(""))


def extract_visible_text(html: ColumnLike) -> Column:
    """The text that a page shows, with a line break for each block element. Null stays null."""
    text = regexp_replace(col(html), _INVISIBLE_HTML_PATTERN, "")
    text = regexp_replace(text, rf"</?(?i:{'|'.join(_BLOCK_TAGS)})\b[^<>]*+>", "\n")
    text = regexp_replace(text, r"<[A-Za-z/!?][^<>]*+>", "")
    for reference, character in _HTML_ENTITIES.items():
        text = replace(text, lit(reference), lit(character))
    return text


def drop_boilerplate(
    pages: DataFrame,
    max_ratio: float = 0.5,
    min_pages: int = 2,
    host_col: str = "host",
    text_col: str = "text",
) -> DataFrame:
    """Add ``clean_text``, ``n_lines`` and ``n_dropped``, dropping lines on over ``max_ratio`` of their host's pages.

    Lines are trimmed, and blank ones are neither counted nor kept. A line counts once per page and must be on
    ``min_pages`` pages to go, so a lone page keeps everything; a share of exactly the ratio stays. Other lines keep
    their order and repeats. Every row is a page, also a repeated one or one with a null text, whose ``clean_text`` is
    null. Pages with a null host belong to no site and lose nothing. All columns are kept, except those that the results
    replace, and an empty table gives no rows.
    """
    if not 0 < max_ratio <= 1:
        raise ValueError("The ratio must be above 0 and at most 1.")
    lined = stash_columns(
        pages, host=col(host_col), lines=_split_lines(col(text_col).cast("string"))
    )
    # Every page also holds the null line, whose count is thus the host's page total.
    counted = coalesce(when(F.col("host").isNotNull(), F.col("lines")), array())
    held = array_append(array_distinct(transform(counted, _line_hash)), lit(None))
    sightings = lined.select("host", explode(held).alias("line"))
    with workspace(pages.sparkSession) as store:
        counts = store(
            sightings.groupBy("host", "line")
            .count()
            .filter(F.col("count") >= min_pages)
        )
        totals = counts.filter("line is null").select(
            "host", F.col("count").alias("pages")
        )
        shares = joins.join_with_known_sizes(
            counts.filter("line is not null"), totals, ["host"], "pages", "inner"
        )
        frequent = shares.filter(F.col("count") / F.col("pages") > max_ratio)
        sites = frequent.unionByName(totals, allowMissingColumns=True).groupBy(
            "host", "pages"
        )
        sites = sites.agg(sort_array(collect_list("line")).alias("boilerplate"))
        boilerplate = materialize(
            sites.filter(
                (size("boilerplate") > 0) | (F.col("pages") > joins.ROWS_PER_SALT)
            )
        )

    kept = F.filter(
        "lines",
        lambda line: ~_sorted_array_contains(F.col("boilerplate"), _line_hash(line)),
    )
    cleaned = joins.join_with_known_sizes(
        lined, boilerplate, ["host"], "pages"
    ).withColumn("kept", kept)
    results = {
        "clean_text": array_join("kept", "\n"),
        "n_lines": coalesce(array_size("lines"), lit(0)),
        "n_dropped": coalesce(array_size("lines") - array_size("kept"), lit(0)),
    }
    return restore_columns(cleaned.withColumns(results), pages, *results)


def _split_lines(text: Column) -> Column:
    return array_remove(
        transform(split(text, "\n"), lambda line: btrim(line, lit(" \t\r\f\v"))), ""
    )


def _line_hash(line: Column) -> Column:
    return xxhash64(line)


def _sorted_array_contains(values: Column, wanted: Column) -> Column:
    """Binary search, so that long pages with long lists do not take quadratic time. The list may be null or empty."""

    def advance(state: Column, bit: Column) -> Column:
        probe = state.place + call_function("shiftleft", lit(1), bit)
        return when(
            get(values, probe) <= state.wanted, state.withField("place", probe)
        ).otherwise(state)

    bits = sequence(ceil(log2(array_size(values))).cast("int"), lit(0))
    start = struct(wanted.alias("wanted"), lit(0).alias("place"))
    return aggregate(
        bits, start, advance, lambda state: get(values, state.place) == state.wanted
    ).eqNullSafe(True)
