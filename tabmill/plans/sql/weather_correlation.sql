WITH cells AS (SELECT reading_id, measure, nullif(cell, -9999) AS x FROM {{_weather_cells}})
SELECT a.measure AS measure_a, b.measure AS measure_b, count(a.x + b.x) AS n_pairs,
    CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
        THEN corr(a.x, b.x) END AS r
FROM cells AS a JOIN cells AS b USING (reading_id)
GROUP BY a.measure, b.measure
