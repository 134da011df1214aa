WITH cells AS {{_numeric_cells}}, modes AS (
    SELECT name, first(x ORDER BY n DESC, x) AS commonest
    FROM (SELECT name, x, count(x) AS n FROM cells GROUP BY ALL)
    GROUP BY name
), fills AS (
    SELECT name, unnest(['constant', 'mean', 'median', 'mode']) AS strategy,
        unnest([999, avg(x), median(x), any_value(commonest)]) AS fill
    FROM cells JOIN modes USING (name)
    GROUP BY name
)
SELECT passenger_id, strategy, max(coalesce(x, fill)) FILTER (name = 'age') AS age,
    max(coalesce(x, fill)) FILTER (name = 'fare') AS fare, max(coalesce(x, fill)) FILTER (name = 'sibsp') AS sibsp
FROM cells JOIN fills USING (name)
GROUP BY ALL
