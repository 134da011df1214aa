SELECT request_no, profile_id, income, passenger_id, province
FROM (VALUES (0, 'refused'), (1, 'high'), (2, 'refused'), (3, 'none')) AS requests (request_no, income)
JOIN passenger_profiles USING (income)
