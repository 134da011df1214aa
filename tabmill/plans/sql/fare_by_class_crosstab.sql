SELECT pclass, avg(fare) FILTER (survived = 0) AS mean_fare_0, avg(fare) FILTER (survived = 1) AS mean_fare_1
FROM {{_passengers}}
WHERE pclass IS NOT NULL AND survived IN (0, 1) AND fare IS NOT NULL
GROUP BY pclass
