-- One row per reading and measure, with NaN as null.
SELECT reading_id, measure, nullif(cell, 'NaN'::DOUBLE) AS cell
FROM weather_readings UNPIVOT INCLUDE NULLS (
    cell FOR measure IN (
        p_mbar, t_degc, tpot_k, tdew_degc, rh_pct, vpmax_mbar, vpact_mbar, vpdef_mbar, sh_gkg, h2oc_mmol, rho_gm3,
        wv_ms, max_wv_ms, wd_deg
    )
)
