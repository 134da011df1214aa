WITH fares AS (
    SELECT min(fare) AS low, max(fare) AS high, unnest(range(5)) AS k FROM passengers WHERE isfinite(fare)
), bands AS (
    SELECT 'age' AS banding, k::INT AS band, 10 * k::DOUBLE AS band_lo, 10 * (k + 1)::DOUBLE AS band_hi
    FROM range(9) AS decades (k)
    UNION ALL
    SELECT 'fare', k::INT, low + k * (high - low) / 5, if(k = 4, high, low + (k + 1) * (high - low) / 5) FROM fares
), measured AS (
    SELECT sex, survived, banding, x FROM {{_passengers}} UNPIVOT (x FOR banding IN (age, fare))
)
SELECT banding, band, sex, band_lo, band_hi, count(*) AS n_labelled, avg(survived) AS survival_rate
FROM measured JOIN bands USING (banding)
WHERE x <= band_hi AND (x > band_lo OR banding = 'fare' AND band = 0 AND x = band_lo)
    AND sex IS NOT NULL AND survived IS NOT NULL
GROUP BY ALL
