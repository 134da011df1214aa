WITH numbered AS (
    SELECT symbol, bar_date, row_number() OVER (own ORDER BY bar_date) - 1 AS i, count(*) OVER own AS n,
        round(0.8 * n) AS cut, [open_px, high_px, low_px, close_px, volume, wap, trade_count]::DOUBLE[] AS raw
    FROM {{daily_bars}}
    WINDOW own AS (PARTITION BY symbol)
), cells AS (
    SELECT *, min(value) FILTER (i < cut) OVER own AS low, max(value) FILTER (i < cut) OVER own AS high
    FROM (SELECT * EXCLUDE (raw), unnest(raw) AS value, generate_subscripts(raw, 1) AS place FROM numbered)
    WINDOW own AS (PARTITION BY symbol, place)
), scaled AS (
    SELECT symbol, bar_date, i, n, cut,
        list(
            CASE WHEN high > low THEN (value - low) / (high - low) WHEN value IS NOT NULL THEN 0 END ORDER BY place
        ) AS day
    FROM cells
    GROUP BY ALL
)
SELECT symbol, bar_date AS anchor_date, lead(bar_date, 4) OVER days AS last_target_date,
    CASE WHEN i >= 10 AND i + 4 < cut THEN 'train' WHEN i >= cut + 10 AND i < n - 5 THEN 'valid' END AS split,
    list(day) OVER (days ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history,
    list(day[4]) OVER (days ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING) AS targets
FROM scaled
WINDOW days AS (PARTITION BY symbol ORDER BY i)
QUALIFY split IS NOT NULL
