SELECT *, n_0 / nullif(sum(n_0) OVER (), 0) AS share_0, n_1 / nullif(sum(n_1) OVER (), 0) AS share_1
FROM (
    SELECT age IS NULL AS age_missing, count(*) FILTER (survived = 0) AS n_0, count(*) FILTER (survived = 1) AS n_1
    FROM {{_passengers}}
    WHERE survived IN (0, 1)
    GROUP BY ALL
)
