SELECT survived, count(*) AS n_rows, avg(age) AS mean_age, avg(sibsp) AS mean_sibsp, avg(parch) AS mean_parch,
    avg(coalesce(sibsp, 0) + coalesce(parch, 0)) AS mean_relatives, avg(fare) AS mean_fare
FROM {{_passengers}}
WHERE survived IS NOT NULL
GROUP BY survived
