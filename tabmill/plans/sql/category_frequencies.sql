WITH counts AS (
    SELECT column_name, category, count(*) AS n_rows, min(passenger_id) AS first_id
    FROM (SELECT * REPLACE (survived::VARCHAR AS survived, pclass::VARCHAR AS pclass) FROM passengers)
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (survived, pclass, sex, ticket, cabin, embarked))
    GROUP BY column_name, category
)
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY first_id) - 1 AS seen_rank, category, n_rows,
    CASE WHEN category IS NOT NULL THEN n_rows / sum(n_rows) OVER known END AS share,
    CASE WHEN category IS NOT NULL THEN row_number() OVER (known ORDER BY n_rows DESC, first_id) - 1 END AS count_rank
FROM counts
WINDOW known AS (PARTITION BY column_name, category IS NULL)
