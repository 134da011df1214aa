WITH bucketed AS (SELECT *, 'H' AS freq, date_trunc('hour', bar_ts) AS bucket FROM {{_bars}})
SELECT * EXCLUDE (freq) RENAME (bucket AS hour_ts) FROM {{_bucket_bars}}
