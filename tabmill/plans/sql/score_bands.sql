SELECT model_name, stage, band, band_lo, band_hi,
    count(*) FILTER (survived = 0) AS n_0, count(*) FILTER (survived = 1) AS n_1
FROM {{_usable_scores}}
JOIN (SELECT k::INT AS band, (k + 1) / 10 AS band_lo, (k + 2) / 10 AS band_hi FROM range(7) AS bands (k))
    ON probability > band_lo AND probability <= band_hi
GROUP BY ALL
