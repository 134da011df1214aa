WITH bucketed AS (SELECT *, 'D' AS freq, bar_ts::DATE AS bucket FROM {{_bars}})
SELECT * EXCLUDE (freq) RENAME (bucket AS bar_date) FROM {{_bucket_bars}}
