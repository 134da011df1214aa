SELECT symbol, bar_date AS anchor_date,
    CASE
        WHEN i >= 10 AND i < round(0.8 * n) AND i <= n - 3 THEN 'train'
        WHEN i >= round(0.8 * n) + 10 AND i < n - 3 THEN 'valid'
    END AS split,
    list_select(list(day) OVER (days ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING), [1, 3, 5, 7, 9]) AS history,
    list(day[4]) OVER (days ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS targets
FROM {{_scaled_days}}
WINDOW days AS (PARTITION BY symbol ORDER BY i)
QUALIFY split IS NOT NULL
