SELECT passenger_id, survived,
    (pclass IS NOT DISTINCT FROM 1)::INT AS pclass_1,
    (pclass IS NOT DISTINCT FROM 2)::INT AS pclass_2,
    (pclass IS NOT DISTINCT FROM 3)::INT AS pclass_3,
    (sex IS NOT DISTINCT FROM 'female')::INT AS sex_female,
    (sex IS NOT DISTINCT FROM 'male')::INT AS sex_male,
    (embarked IS NOT DISTINCT FROM 'K')::INT AS embarked_k,
    (embarked IS NOT DISTINCT FROM 'N')::INT AS embarked_n,
    (embarked IS NOT DISTINCT FROM 'V')::INT AS embarked_v
FROM passengers
