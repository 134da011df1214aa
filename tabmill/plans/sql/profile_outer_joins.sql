WITH joined AS (
    SELECT 'left' AS join_kind, p.passenger_id AS listed_id, b.passenger_id AS booked_id, profile_id, full_name, income
    FROM passengers AS p LEFT JOIN passenger_profiles AS b ON p.passenger_id = b.passenger_id
    UNION ALL
    SELECT 'right' AS join_kind, p.passenger_id AS listed_id, b.passenger_id AS booked_id, profile_id, full_name, income
    FROM passengers AS p RIGHT JOIN passenger_profiles AS b ON p.passenger_id = b.passenger_id
    UNION ALL
    SELECT 'outer' AS join_kind, p.passenger_id AS listed_id, b.passenger_id AS booked_id, profile_id, full_name, income
    FROM passengers AS p FULL JOIN passenger_profiles AS b ON p.passenger_id = b.passenger_id
)
SELECT join_kind, coalesce(listed_id, booked_id) AS passenger_id, profile_id, full_name, income,
    CASE WHEN profile_id IS NULL THEN 'passengers' WHEN listed_id IS NULL THEN 'profiles' ELSE 'both' END AS found_in
FROM joined
