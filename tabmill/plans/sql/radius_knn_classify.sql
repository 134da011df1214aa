WITH points AS (
    SELECT * FROM sample_points WHERE problem IN ('petals', 'xor', 'circles') AND isfinite(x1) AND isfinite(x2)
), labelled AS (
    SELECT * FROM points WHERE outcome IN (0, 1, 2)
)
SELECT q.point_id, q.problem, (sum(count(p.outcome)) OVER (PARTITION BY q.point_id))::BIGINT AS n_neighbours,
    p.outcome::INT AS predicted, count(p.outcome) AS votes
FROM points AS q LEFT JOIN labelled AS p
    ON q.problem = p.problem AND (q.x1 - p.x1) * (q.x1 - p.x1) + (q.x2 - p.x2) * (q.x2 - p.x2) <= 0.015625
WHERE coalesce(isnan(q.outcome), true)
GROUP BY q.point_id, q.problem, p.outcome
QUALIFY row_number() OVER (PARTITION BY q.point_id ORDER BY votes DESC, p.outcome) = 1
