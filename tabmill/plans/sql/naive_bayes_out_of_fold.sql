WITH folded AS (
    SELECT passenger_id, survived, f, (ntile(5) OVER (ORDER BY passenger_id) - 1)::INT AS fold
    FROM (SELECT *, [f1, f2, f3, f4, f5, f6, f7, f8] AS f FROM prepared_passengers)
    WHERE survived IN (0, 1) AND len([x FOR x IN f IF isfinite(x)]) = 8
), cells AS (
    SELECT passenger_id, survived, fold, generate_subscripts(f, 1) AS k, unnest(f) AS x FROM folded
), training AS (
    SELECT survived AS label, k, x, unnest([other FOR other IN range(5) IF other <> cells.fold]) AS fold FROM cells
), smoothing AS (
    SELECT fold, 1e-9 * max(spread) AS extra
    FROM (SELECT fold, var_pop(x) AS spread FROM training GROUP BY fold, k)
    GROUP BY fold
), fitted AS (
    SELECT fold, label, k, count(*) AS n, avg(x) AS centre, var_pop(x) + extra AS spread
    FROM training JOIN smoothing USING (fold)
    WHERE extra > 0
    GROUP BY fold, label, k, extra
), evidence AS (
    SELECT passenger_id, label, ln(max(n)) - sum(ln(spread) + pow(x - centre, 2) / spread) / 2 AS weight
    FROM cells JOIN fitted USING (fold, k)
    GROUP BY passenger_id, label
), odds AS (
    SELECT *, exp(weight - max(weight) OVER (PARTITION BY passenger_id)) AS relative FROM evidence
)
SELECT passenger_id, fold, survived, sum(label * relative) / sum(relative) AS probability
FROM folded LEFT JOIN odds USING (passenger_id)
GROUP BY ALL
