-- Each intraday bar once, with NaN as null.
SELECT DISTINCT bar_id, symbol, bar_ts, volume, trade_count, received_at,
    nullif(open_px, 'NaN'::DOUBLE) AS open_px, nullif(high_px, 'NaN'::DOUBLE) AS high_px,
    nullif(low_px, 'NaN'::DOUBLE) AS low_px, nullif(close_px, 'NaN'::DOUBLE) AS close_px,
    nullif(wap, 'NaN'::DOUBLE) AS wap
FROM intraday_bars
