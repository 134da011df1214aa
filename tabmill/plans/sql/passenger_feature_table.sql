WITH coded AS (
    SELECT passenger_id, survived, pclass AS z_pclass,
        CASE
            WHEN title IN ('Lady', 'Countess', 'the Countess', 'Capt', 'Col', 'Mlle', 'Ms', 'Mme', 'Don', 'Dona', 'Dr',
                'Major', 'Rev', 'Sir', 'Jonkheer') THEN 4
            ELSE list_position(['Mr', 'Miss', 'Mrs', 'Master'], title) - 1
        END AS z_title,
        list_position(['male', 'female'], sex) - 1 AS z_sex,
        age AS z_age, sibsp AS z_sibsp, parch AS z_parch, fare AS z_fare,
        list_position(['N', 'V', 'K'], embarked) - 1 AS z_embarked,
        sibsp + parch + 1 AS z_family
    FROM (SELECT *, trim(regexp_extract(full_name, '^[^,]*,([^,.]*)', 1), ' ') AS title FROM {{_passengers}})
), filled AS (
    SELECT passenger_id, survived, coalesce(COLUMNS('^z_.*'), -1)::DOUBLE AS "\0" FROM coded
)
SELECT passenger_id, survived,
    coalesce((COLUMNS('^z_.*') - avg(COLUMNS('^z_.*')) OVER ()) / nullif(stddev_pop(COLUMNS('^z_.*')) OVER (), 0), 0)
        AS "\0"
FROM filled
