WITH kept AS (
    SELECT station_id, try_strptime(date_time, '%d.%m.%Y %H:%M:%S') AS reading_ts, features
    FROM (SELECT *, [p_mbar, t_degc, vpmax_mbar, vpdef_mbar, sh_gkg, rho_gm3, wv_ms] AS features FROM weather_readings)
    WHERE strftime(reading_ts, '%d.%m.%Y %H:%M:%S') = date_time
        AND len([x FOR x IN features IF isfinite(x) AND x <> -9999]) = 7
    QUALIFY row_number() OVER (PARTITION BY station_id, reading_ts ORDER BY reading_id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY reading_ts) - 1 AS pos,
        if(pos < 715 * count(*) OVER (PARTITION BY station_id) // 1000, 'train', 'valid') AS split
    FROM kept
), scaled AS (
    SELECT station_id, reading_ts, pos, split, k,
        coalesce((x - avg(x) FILTER (split = 'train') OVER own)
            / nullif(stddev_pop(x) FILTER (split = 'train') OVER own, 0), 0) AS z
    FROM (SELECT *, generate_subscripts(features, 1) AS k, unnest(features) AS x FROM numbered)
    WINDOW own AS (PARTITION BY station_id, k)
)
SELECT station_id, reading_ts, pos, split,
    max(z) FILTER (k = 1) AS z_p_mbar,
    max(z) FILTER (k = 2) AS z_t_degc,
    max(z) FILTER (k = 3) AS z_vpmax_mbar,
    max(z) FILTER (k = 4) AS z_vpdef_mbar,
    max(z) FILTER (k = 5) AS z_sh_gkg,
    max(z) FILTER (k = 6) AS z_rho_gm3,
    max(z) FILTER (k = 7) AS z_wv_ms
FROM scaled
GROUP BY ALL
