-- Each symbol's n days, numbered i from 0, with their seven values scaled from 0 to 1.
SELECT symbol, bar_date, row_number() OVER (own ORDER BY bar_date) - 1 AS i, count(*) OVER own AS n,
    [
        (open_px - min(open_px) OVER own)
            / coalesce(nullif(max(open_px) OVER own - min(open_px) OVER own, 0), 1),
        (high_px - min(high_px) OVER own)
            / coalesce(nullif(max(high_px) OVER own - min(high_px) OVER own, 0), 1),
        (low_px - min(low_px) OVER own)
            / coalesce(nullif(max(low_px) OVER own - min(low_px) OVER own, 0), 1),
        (close_px - min(close_px) OVER own)
            / coalesce(nullif(max(close_px) OVER own - min(close_px) OVER own, 0), 1),
        (volume - min(volume) OVER own)
            / coalesce(nullif(max(volume) OVER own - min(volume) OVER own, 0), 1),
        (wap - min(wap) OVER own)
            / coalesce(nullif(max(wap) OVER own - min(wap) OVER own, 0), 1),
        (trade_count - min(trade_count) OVER own)
            / coalesce(nullif(max(trade_count) OVER own - min(trade_count) OVER own, 0), 1)
    ] AS day
FROM {{daily_bars}}
WINDOW own AS (PARTITION BY symbol)
