SELECT pclass, sex, count(*) AS n_rows, count(survived) AS n_labelled, avg(survived) AS mean,
    var_samp(survived) AS variance, avg(survived) AS custom_mean, count(*) AS custom_size
FROM passengers
WHERE pclass IS NOT NULL AND sex IS NOT NULL
GROUP BY pclass, sex
