SELECT passenger_id, name_parts, name_parts[1] AS surname,
    nullif(count(name_parts) OVER (PARTITION BY name_parts[1]), 0) AS surname_count,
    coalesce(nullif(substr(cabin, 1, 1), ''), 'NA') AS deck,
    CASE WHEN age IS NULL THEN 'unknown' WHEN age > 18 THEN 'adult' ELSE 'child' END AS age_group
FROM (SELECT *, string_split(full_name, ',') AS name_parts FROM {{_passengers}})
