"""Reference implementations of selected corpus jobs in DuckDB SQL, used by the tests to verify job output."""

NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words FROM documents
), sets AS (
    SELECT doc_id, list_distinct([
        concat_ws(' ', words[first], words[first + 1], words[first + 2])
        FOR first IN generate_series(1, greatest(len(words) - 2, least(len(words), 1)))
    ]) AS shingles FROM texts
), held AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS (
    SELECT one.doc_id, other.doc_id AS other_id FROM held one JOIN held other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 85 * (one.size + other.size - count(*))
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM sets
    UNION
    SELECT reach.doc_id, other_id FROM reach JOIN links ON links.doc_id = reached
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(reached) AS component_id FROM reach GROUP BY doc_id) USING (doc_id)
"""

EMBEDDING_NEIGHBOURS_SQL = """
WITH usable AS MATERIALIZED (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([value FOR value IN embedding IF isfinite(value)]) = len(embedding)
        AND len([value FOR value IN embedding IF value <> 0]) > 0
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector) AS score
    FROM usable query JOIN usable other ON len(query.vector) = len(other.vector) AND query.vec_id <> other.vec_id
    WHERE query.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

SITE_BOILERPLATE_SQL = r"""
WITH marked AS (
    SELECT page_id, nullif(lower(regexp_extract(url, '//([^/?#:]+)', 1)), '') AS host,
        regexp_replace(regexp_replace(regexp_replace(
            html, '(?si)<script\b.*?</script>|<style\b.*?</style>|<title\b.*?</title>|<!--.*?-->', '', 'g'),
            '(?i)</?(article|body|br|div|footer|h[1-6]|header|li|nav|ol|p|section|td|tr|ul)\b[^<>]*>', chr(10), 'g'),
            '<[A-Za-z/!?][^<>]*>', '', 'g') AS text
    FROM pages
), shown AS (
    SELECT page_id, host, count(*) OVER (PARTITION BY host) AS host_pages,
        text.replace('&nbsp;', ' ').replace('&quot;', '"').replace('&#39;', '''').replace('&#x27;', '''')
            .replace('&lt;', '<').replace('&gt;', '>').replace('&copy;', '©').replace('&middot;', '·')
            .replace('&amp;', '&').string_split(chr(10)) AS parts
    FROM marked
), lines AS (
    FROM (
        SELECT page_id, host, host_pages, trim(unnest(parts), E' \t\r') AS line, generate_subscripts(parts, 1) AS place
        FROM shown
    ) WHERE line <> ''
), judged AS (
    SELECT page_id, line, place, count(DISTINCT page_id) OVER (PARTITION BY host, line) AS line_pages,
        host IS NOT NULL AND line_pages >= 2 AND line_pages / host_pages > 0.01 AS dropped
    FROM lines
)
SELECT page_id, host,
    CASE WHEN bool_or(parts IS NOT NULL)
        THEN coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '') END AS clean_text,
    count(line)::INTEGER AS n_lines, (count(line) FILTER (dropped))::INTEGER AS n_dropped
FROM shown LEFT JOIN judged USING (page_id) GROUP BY page_id, host
"""

PAGE_ARCHIVE_SQL = """
WITH captures AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response_id
    FROM pages
)
SELECT page_id, payload_bytes,
    array_to_string([
        substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, first, 5))::INTEGER + 1, 1)
        FOR first IN range(1, 160, 5)
    ], '') AS payload_digest,
    CASE WHEN page_id = response_id THEN 'response' ELSE 'revisit' END AS record_type,
    nullif(response_id, page_id) AS refers_to
FROM captures
"""
