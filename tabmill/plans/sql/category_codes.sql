WITH provinces AS (
    SELECT province, (row_number() OVER (ORDER BY province) - 1)::INT AS province_sorted,
        (row_number() OVER (ORDER BY min(profile_id)) - 1)::INT AS seen
    FROM passenger_profiles
    WHERE province IS NOT NULL
    GROUP BY province
)
SELECT profile_id, province_sorted, coalesce(seen, -1) AS province_seen,
    list_position(['low', 'medium', 'high'], income) - 1 AS income_code,
    income IS NOT NULL AND income_code IS NULL AS income_unknown
FROM passenger_profiles LEFT JOIN provinces USING (province)
