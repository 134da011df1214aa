WITH hours AS (
    SELECT unnest(generate_series(min(bar_ts)::DATE - 7, max(bar_ts), INTERVAL 1 HOUR)) AS start FROM intraday_bars
), bucketed AS (
    SELECT *, unnest(['T', 'H', 'BH']) AS freq,
        unnest([date_trunc('minute', bar_ts), date_trunc('hour', bar_ts), start]) AS bucket
    FROM {{_bars}}
    ASOF JOIN (SELECT * FROM hours WHERE isodow(start) <= 5 AND hour(start) BETWEEN 9 AND 16) ON bar_ts >= start
)
SELECT * RENAME (bucket AS bucket_ts) FROM {{_bucket_bars}}
