WITH sorted AS (
    SELECT list(age ORDER BY age) AS ages, count(*) - 1 AS last FROM {{_passengers}} WHERE age IS NOT NULL
), edges AS (
    SELECT k, ages[k * last // 10 + 1] AS below,
        below + (k * last % 10) / 10 * (ages[(k * last + 9) // 10 + 1] - below) AS edge
    FROM (SELECT *, unnest(range(11)) AS k FROM sorted)
), deciles AS (
    SELECT k::INT AS decile, edge AS age_lo, lead(edge) OVER (ORDER BY k) AS age_hi FROM edges
)
SELECT decile, sex, age_lo, age_hi, count(*) AS n_labelled, avg(survived) AS survival_rate
FROM {{_passengers}} JOIN deciles ON age <= age_hi AND (age > age_lo OR decile = 0)
WHERE sex IS NOT NULL AND survived IS NOT NULL
GROUP BY ALL
