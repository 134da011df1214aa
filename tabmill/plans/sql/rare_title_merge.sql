WITH titled AS (
    SELECT trim(regexp_extract(full_name, ',([^,.]*)', 1), ' ') AS title,
        CASE WHEN title IN (
            'Lady', 'Countess', 'the Countess', 'Capt', 'Col', 'Mlle', 'Ms', 'Mme', 'Don', 'Dona', 'Dr', 'Major', 'Rev',
            'Sir', 'Jonkheer'
        ) THEN 'Rare' ELSE title END AS merged_title
    FROM passengers WHERE contains(full_name, ',')
)
SELECT title, merged_title, count(*) AS n_before, (sum(count(*)) OVER (PARTITION BY merged_title))::BIGINT AS n_after
FROM titled
GROUP BY title, merged_title
