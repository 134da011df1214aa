WITH cells AS {{_numeric_cells}}, fitted AS (
    SELECT name, unnest(['standard', 'minmax', 'maxabs']) AS scaler, unnest([avg(x), min(x), 0]) AS centre,
        unnest([stddev_pop(x), max(x) - min(x), max(abs(x))]) AS spread
    FROM cells
    GROUP BY name
), scaled AS (
    SELECT passenger_id, scaler, name, if(spread = 0, 0 * x, (x - centre) / spread) AS z
    FROM cells JOIN fitted USING (name)
)
SELECT passenger_id, scaler, max(z) FILTER (name = 'age') AS age, max(z) FILTER (name = 'fare') AS fare,
    max(z) FILTER (name = 'sibsp') AS sibsp
FROM scaled
GROUP BY ALL
