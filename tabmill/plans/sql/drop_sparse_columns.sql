WITH counts AS (
    SELECT column_name, n_filled, threshold, n_filled >= threshold AS kept,
        list_position(['passenger_id', 'survived', 'pclass', 'full_name', 'sex', 'age', 'sibsp', 'parch', 'ticket',
            'fare', 'cabin', 'embarked'], column_name) AS place
    FROM (SELECT count(COLUMNS(*)), (count(*) + 1) // 2 AS threshold FROM {{_passengers}})
    UNPIVOT (n_filled FOR column_name IN (COLUMNS(* EXCLUDE threshold)))
)
SELECT column_name, n_filled, threshold, kept,
    CASE WHEN kept THEN (row_number() OVER (PARTITION BY kept ORDER BY place) - 1)::INT END AS new_position
FROM counts
