SELECT *
FROM {{daily_bars}}
JOIN (
    SELECT symbol, bar_ts::DATE AS bar_date, count(*) AS n_bars,
        max(CASE WHEN received_at < '2024-01-15 12:00' THEN 1 WHEN received_at < '2024-03-15 12:00' THEN 2 ELSE 3 END)
            AS last_load
    FROM {{_bars}}
    GROUP BY ALL
) USING (symbol, bar_date)
