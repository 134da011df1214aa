WITH bucketed AS (
    SELECT *, unnest(['W', 'M', 'Q', 'A', 'MS', 'QS', 'AS', 'SM', 'SMS']) AS freq,
        unnest([
            d + (7 - isodow(d))::INT,
            last_day(d),
            last_day(make_date(year(d), 3 * quarter(d), 1)),
            make_date(year(d), 12, 31),
            month_start,
            date_trunc('quarter', d)::DATE,
            make_date(year(d), 1, 1),
            CASE WHEN d = last_day(d) THEN d WHEN day(d) >= 15 THEN month_start + 14 ELSE month_start - 1 END,
            CASE WHEN day(d) >= 15 THEN month_start + 14 ELSE month_start END
        ]) AS bucket
    FROM (SELECT *, bar_ts::DATE AS d, date_trunc('month', bar_ts)::DATE AS month_start FROM {{_bars}})
)
SELECT * RENAME (bucket AS bucket_date) FROM {{_bucket_bars}}
