WITH cleaned AS (
    SELECT passenger_id, pclass, nullif(sex, '') AS sex, nullif(age, 0) AS age, sibsp, parch, nullif(fare, 0) AS fare,
        nullif(cabin, '') AS cabin, nullif(embarked, '') AS embarked
    FROM {{_passengers}}
), flagged AS (
    SELECT *, ['pclass', 'sex', 'age', 'sibsp', 'parch', 'fare', 'cabin', 'embarked'] AS names,
        [pclass IS NULL, sex IS NULL, age IS NULL, sibsp IS NULL, parch IS NULL, fare IS NULL, cabin IS NULL,
            embarked IS NULL] AS gaps
    FROM cleaned
), listed AS (
    SELECT coalesce(list(DISTINCT place ORDER BY place), []) AS places
    FROM (SELECT generate_subscripts(gaps, 1) AS place, unnest(gaps) AS gap FROM flagged)
    WHERE gap
)
SELECT passenger_id, age, fare, cabin, list_select(names, (SELECT places FROM listed)) AS flag_names,
    list_select(gaps, (SELECT places FROM listed)) AS flags
FROM flagged
