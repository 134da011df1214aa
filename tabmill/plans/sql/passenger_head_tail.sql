WITH ends AS (
    (SELECT 'head' AS slice_name, * FROM {{_passengers}} ORDER BY passenger_id LIMIT 5)
    UNION ALL
    (SELECT 'tail', * FROM {{_passengers}} ORDER BY passenger_id DESC LIMIT 5)
)
SELECT slice_name, (row_number() OVER (PARTITION BY slice_name ORDER BY passenger_id) - 1)::INT AS place,
    * EXCLUDE (slice_name)
FROM ends
