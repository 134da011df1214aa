WITH points AS (
    SELECT * FROM sample_points WHERE problem IN ('petals', 'xor', 'circles') AND isfinite(x1) AND isfinite(x2)
), nearest AS (
    SELECT q.point_id, problem, p.outcome, (q.x1 - p.x1) * (q.x1 - p.x1) + (q.x2 - p.x2) * (q.x2 - p.x2) AS squared
    FROM points AS q JOIN points AS p USING (problem)
    WHERE coalesce(isnan(q.outcome), true) AND p.outcome IN (0, 1, 2)
    QUALIFY row_number() OVER (PARTITION BY q.point_id ORDER BY squared, p.point_id) <= 5
)
SELECT point_id, problem, outcome::INT AS predicted, count(*)::INT AS votes,
    sqrt(max(max(squared)) OVER (PARTITION BY point_id)) AS radius
FROM nearest
GROUP BY point_id, problem, outcome
QUALIFY row_number() OVER (PARTITION BY point_id ORDER BY votes DESC, outcome) = 1
