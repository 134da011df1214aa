SELECT (place - 1)::INT AS pos, count(*) AS n_values, avg(pixel) AS mean, stddev_pop(pixel) AS std
FROM (SELECT generate_subscripts(pixels, 1) AS place, unnest(pixels) AS pixel FROM digit_images)
WHERE pixel IS NOT NULL
GROUP BY place
