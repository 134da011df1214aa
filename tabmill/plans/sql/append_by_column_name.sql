SELECT 'passengers' AS origin, passenger_id, sex, pclass FROM passengers
UNION ALL BY NAME
SELECT 'profiles' AS origin, income, province, passenger_id FROM passenger_profiles
