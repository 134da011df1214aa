WITH days AS (
    SELECT unnest(generate_series(min(bar_ts)::DATE - 800, max(bar_ts)::DATE + 800, INTERVAL 1 DAY))::DATE AS d
    FROM intraday_bars
), weekdays AS (
    SELECT d, year(d) AS y, quarter(d) AS q, month(d) AS m FROM days WHERE isodow(d) <= 5
), workdays AS (
    SELECT * FROM weekdays WHERE d NOT IN ('2023-11-23', '2023-12-25', '2024-01-01', '2024-03-29')
), backward AS (
    SELECT 'B' AS freq, d AS bucket FROM weekdays
    UNION ALL SELECT 'C', d FROM workdays
    UNION ALL SELECT 'BMS', min(d) FROM weekdays GROUP BY y, m
    UNION ALL SELECT 'BQS', min(d) FROM weekdays GROUP BY y, q
    UNION ALL SELECT 'BAS', min(d) FROM weekdays GROUP BY y
    UNION ALL SELECT 'CBMS', min(d) FROM workdays GROUP BY y, m
    UNION ALL SELECT 'CBM', max(d) FROM workdays GROUP BY y, m
), forward AS (
    SELECT 'BM' AS freq, max(d) AS bucket FROM weekdays GROUP BY y, m
    UNION ALL SELECT 'BQ', max(d) FROM weekdays GROUP BY y, q
    UNION ALL SELECT 'BA', max(d) FROM weekdays GROUP BY y
), labelled AS (
    SELECT d, freq, max(bucket) AS bucket FROM days JOIN backward ON bucket <= d GROUP BY ALL
    UNION ALL
    SELECT d, freq, min(bucket) FROM days JOIN forward ON bucket >= d GROUP BY ALL
), bucketed AS (
    SELECT * FROM {{_bars}} JOIN labelled ON d = bar_ts::DATE
)
SELECT * RENAME (bucket AS bucket_date) FROM {{_bucket_bars}}
