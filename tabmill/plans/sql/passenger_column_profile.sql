WITH cells AS (
    SELECT column_name, cell,
        CASE
            WHEN column_name IN ('age', 'fare') THEN 'float'
            WHEN column_name IN ('survived', 'pclass', 'sibsp', 'parch') THEN 'integer'
            ELSE 'text'
        END AS kind,
        CASE WHEN kind <> 'text' THEN cell::DOUBLE END AS x
    FROM (SELECT COLUMNS(* EXCLUDE passenger_id)::VARCHAR FROM {{_passengers}})
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, kind, count(*) AS n_rows, count(cell) AS n_filled, count(*) - count(cell) AS n_null,
    count(DISTINCT cell) AS n_distinct,
    CASE WHEN kind <> 'text' THEN coalesce(sum(x), 0) END AS total,
    avg(x) AS mean, var_samp(x) AS variance, stddev_samp(x) AS std, min(x) AS minimum,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS maximum
FROM cells
GROUP BY column_name, kind
