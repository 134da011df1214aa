SELECT passenger_id, pclass, embarked, count(*) OVER alike AS group_size, avg(fare) OVER alike AS group_fare,
    CASE embarked WHEN 'N' THEN 'Norhaven' WHEN 'V' THEN 'Velmouth' WHEN 'Z' THEN 'Zarport' END AS port_name
FROM {{_passengers}}
WINDOW alike AS (PARTITION BY pclass, embarked)
