SELECT passenger_id, row_number() OVER by_id - 1 AS pos,
    CASE WHEN age IS NOT NULL THEN sum(age) OVER by_id END AS running_age
FROM {{_passengers}}
WINDOW by_id AS (ORDER BY passenger_id)
