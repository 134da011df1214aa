WITH numbered AS (
    SELECT row_number() OVER (ORDER BY fare DESC NULLS LAST, passenger_id) - 1 AS pos, passenger_id, fare,
        count(*) OVER () AS n
    FROM {{_passengers}}
)
SELECT 'head' AS slice_name, pos, passenger_id, fare FROM numbered WHERE pos < 5
UNION ALL SELECT 'tail', pos, passenger_id, fare FROM numbered WHERE pos >= n - 5
UNION ALL SELECT 'listed', pos, passenger_id, fare FROM numbered WHERE pos IN (1, 2, 3)
UNION ALL SELECT 'middle', pos, passenger_id, fare FROM numbered WHERE pos >= n // 4 AND pos < n // 2
