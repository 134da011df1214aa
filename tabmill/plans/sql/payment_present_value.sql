WITH worths AS (
    SELECT passenger_id,
        list_transform(payments, lambda x, i: CASE WHEN isfinite(x) THEN x * pow(0.5, i - 1) END) AS worth
    FROM passenger_profiles
    WHERE passenger_id IS NOT NULL
)
SELECT passenger_id, coalesce(sum(list_count(worth)), 0)::BIGINT AS n_payments,
    CASE WHEN abs(sum(list_sum(worth))) >= 1e-9 THEN sum(list_sum(worth)) ELSE 0 END AS present_value
FROM worths
GROUP BY passenger_id
