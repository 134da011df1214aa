-- The passengers with NaN as null.
SELECT * REPLACE (nullif(age, 'NaN'::DOUBLE) AS age, nullif(fare, 'NaN'::DOUBLE) AS fare) FROM passengers
