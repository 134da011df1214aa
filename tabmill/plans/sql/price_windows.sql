SELECT symbol, bar_date AS anchor_date,
    CASE
        WHEN i >= 10 AND i < round(0.8 * n) THEN 'train'
        WHEN i >= round(0.8 * n) + 10 AND i < n - 1 THEN 'valid'
    END AS split,
    list(day) OVER (PARTITION BY symbol ORDER BY i ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING) AS history,
    day[4] AS target
FROM {{_scaled_days}}
QUALIFY split IS NOT NULL
