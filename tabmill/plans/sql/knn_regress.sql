WITH points AS (
    SELECT * FROM sample_points WHERE problem IN ('linear', 'quartic') AND isfinite(x1)
), nearest AS (
    SELECT q.point_id, problem, p.outcome, abs(q.x1 - p.x1) AS distance,
        row_number() OVER (PARTITION BY q.point_id ORDER BY distance, p.point_id) AS place
    FROM points AS q JOIN points AS p USING (problem)
    WHERE coalesce(isnan(q.outcome), true) AND isfinite(p.outcome)
    QUALIFY place <= 20
)
SELECT point_id, k, problem, avg(outcome) AS predicted, max(distance) AS radius
FROM (SELECT *, unnest([5, 20]) AS k FROM nearest)
WHERE place <= k
GROUP BY ALL
