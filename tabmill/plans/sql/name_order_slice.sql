WITH numbered AS (
    SELECT passenger_id, row_number() OVER (ORDER BY full_name NULLS LAST, passenger_id) - 1 AS pos, full_name
    FROM passengers
)
SELECT * FROM numbered WHERE pos <= (SELECT pos FROM numbered ORDER BY passenger_id LIMIT 1 OFFSET 2)
