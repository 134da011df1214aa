WITH operands AS (
    SELECT passenger_id, pclass, sibsp, CASE WHEN isfinite(fare) THEN fare END AS fare,
        nullif(sibsp + parch, 0) AS relatives, parch - sibsp AS gap
    FROM passengers
)
SELECT passenger_id, fare / relatives AS fare_per_relative, fare * fare AS fare_squared,
    round_even(fare, 0) AS fare_rounded,
    floor(gap / 8)::BIGINT AS gap_quotient,
    gap - 8 * floor(gap / 8)::BIGINT AS gap_remainder,
    format('{:,.2f}', fare) AS fare_text,
    round_even(100 * sibsp / relatives, 0)::BIGINT || '%' AS sibsp_percent,
    CASE WHEN pclass BETWEEN 1 AND 3 THEN 'class ' || pclass || ' ' || repeat('*', pclass) END AS class_label
FROM operands
