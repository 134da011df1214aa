SELECT 'passenger_' || passenger_id AS passenger_key, survived, pclass AS travel_class, full_name,
    'OTHER_' || full_name AS other_name, sex
FROM {{_passengers}}
WHERE age > 18
    AND (pclass IN (1, 2) OR fare > 20)
    AND (embarked IS NULL OR embarked NOT IN ('V', 'K'))
    AND coalesce(sibsp > 0, false) <> coalesce(parch > 0, false)
