WITH points AS (
    SELECT * FROM sample_points
    WHERE problem IN ('petals', 'xor', 'circles') AND isfinite(x1) AND isfinite(x2) AND outcome IN (0, 1, 2)
), nearest AS (
    SELECT q.point_id, problem, q.outcome AS own, p.outcome, row_number() OVER (
        PARTITION BY q.point_id ORDER BY (q.x1 - p.x1) * (q.x1 - p.x1) + (q.x2 - p.x2) * (q.x2 - p.x2), p.point_id
    ) AS place
    FROM points AS q JOIN points AS p USING (problem)
    WHERE q.point_id <> p.point_id
    QUALIFY place <= 20
), predicted AS (
    SELECT problem, k::INT AS k, own, outcome
    FROM (SELECT *, unnest(generate_series(place, 20)) AS k FROM nearest)
    GROUP BY point_id, problem, k, own, outcome
    QUALIFY row_number() OVER (PARTITION BY point_id, k ORDER BY count(*) DESC, outcome) = 1
)
SELECT problem, k, count(*) AS n_points, count(*) FILTER (own = outcome) AS n_correct, n_correct / n_points AS accuracy,
    row_number() OVER (PARTITION BY problem ORDER BY n_correct DESC, k) = 1 AS is_best
FROM predicted
GROUP BY problem, k
