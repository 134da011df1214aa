SELECT p.passenger_id, full_name, profile_id, b.passenger_id AS passenger_id_profile, income
FROM passengers AS p
LEFT JOIN (SELECT *, row_number() OVER (ORDER BY profile_id) - 1 AS pos FROM passenger_profiles) AS b
    ON p.passenger_id = b.pos
