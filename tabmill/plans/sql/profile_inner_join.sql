SELECT profile_id, p.passenger_id, b.passenger_id AS holder_id, full_name, pclass, province, income
FROM passengers AS p JOIN passenger_profiles AS b ON p.passenger_id = b.passenger_id
