WITH scoped AS (
    SELECT *, unnest([measure, 'all']) AS scope,
        list_position(['p_mbar', 't_degc', 'tpot_k', 'tdew_degc', 'rh_pct', 'vpmax_mbar', 'vpact_mbar', 'vpdef_mbar',
            'sh_gkg', 'h2oc_mmol', 'rho_gm3', 'wv_ms', 'max_wv_ms', 'wd_deg'], measure) AS place
    FROM {{_weather_cells}}
    WHERE cell IS NOT NULL
)
SELECT scope, extreme, cell AS cell_value, reading_id, measure
FROM (SELECT *, unnest(['min', 'max']) AS extreme, unnest([cell, -cell]) AS badness FROM scoped)
QUALIFY row_number() OVER (PARTITION BY scope, extreme ORDER BY badness, reading_id, place) = 1
