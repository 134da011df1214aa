WITH points AS (
    SELECT * FROM sample_points WHERE problem IN ('linear', 'quartic') AND isfinite(x1) AND isfinite(outcome)
), lines AS (
    SELECT problem, if(min(x1) < max(x1), regr_slope(outcome, x1), 0) AS slope,
        avg(outcome) - slope * avg(x1) AS intercept
    FROM points
    GROUP BY problem
)
SELECT problem, count(*) AS n_rows, slope, intercept, avg(pow(outcome - intercept - slope * x1, 2)) AS mse
FROM points JOIN lines USING (problem)
GROUP BY ALL
