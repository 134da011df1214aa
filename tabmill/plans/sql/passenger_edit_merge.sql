WITH winners AS (
    SELECT passenger_id, field_name, new_value
    FROM passenger_edits
    WHERE field_name IN ('full_name', 'cabin')
        OR field_name IN ('age', 'fare') AND coalesce(regexp_full_match(new_value, '[0-9]+(\.[0-9]+)?'), true)
    QUALIFY row_number() OVER (PARTITION BY passenger_id, field_name ORDER BY edited_at DESC, edit_id DESC) = 1
), patches AS (
    SELECT passenger_id, map(list(field_name), list(new_value)) AS patch FROM winners GROUP BY passenger_id
)
SELECT passenger_id, survived, pclass,
    CASE WHEN map_contains(patch, 'full_name') THEN patch['full_name'] ELSE full_name END AS full_name,
    sex,
    CASE WHEN map_contains(patch, 'age') THEN patch['age']::DOUBLE ELSE age END AS age,
    sibsp, parch, ticket,
    CASE WHEN map_contains(patch, 'fare') THEN patch['fare']::DOUBLE ELSE fare END AS fare,
    CASE WHEN map_contains(patch, 'cabin') THEN patch['cabin'] ELSE cabin END AS cabin,
    embarked,
    CASE WHEN p.passenger_id IS NULL THEN 'inserted' WHEN patch IS NULL THEN 'kept' ELSE 'updated' END AS change_kind
FROM {{_passengers}} AS p FULL JOIN patches USING (passenger_id)
