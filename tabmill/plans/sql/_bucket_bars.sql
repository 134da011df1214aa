-- One bar per freq, symbol and bucket of the enclosing statement's table "bucketed".
SELECT freq, symbol, bucket,
    first(open_px ORDER BY bar_ts, bar_id) FILTER (open_px IS NOT NULL) AS open_px,
    max(high_px) AS high_px,
    min(low_px) AS low_px,
    last(close_px ORDER BY bar_ts, bar_id) FILTER (close_px IS NOT NULL) AS close_px,
    coalesce(sum(volume), 0)::BIGINT AS volume,
    coalesce(sum(wap * volume), 0) / nullif(sum(volume), 0) AS wap,
    coalesce(sum(trade_count), 0)::BIGINT AS trade_count
FROM bucketed
GROUP BY freq, symbol, bucket
HAVING count(bucketed.open_px) > 0
