-- One row per passenger and numeric column that is imputed or scaled.
SELECT passenger_id, name, x
FROM (SELECT passenger_id, age, fare, sibsp::DOUBLE AS sibsp FROM {{_passengers}})
UNPIVOT INCLUDE NULLS (x FOR name IN (age, fare, sibsp))
