SELECT bar_id, symbol, row_number() OVER series - 1 AS pos, ratio,
    CASE WHEN ratio IS NOT NULL THEN product(ratio) OVER series END AS growth
FROM (
    SELECT *,
        CASE WHEN isfinite(open_px) AND isfinite(close_px) AND least(open_px, close_px) > 0 THEN close_px / open_px END
            AS ratio
    FROM {{_bars}}
)
WINDOW series AS (PARTITION BY symbol ORDER BY bar_ts, bar_id)
