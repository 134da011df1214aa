WITH cells AS (
    SELECT profile_id, name, category
    FROM passenger_profiles UNPIVOT INCLUDE NULLS (category FOR name IN (province, income))
), flags AS (
    SELECT profile_id, name || '_' || coalesce(category, '<null>') AS flag_name,
        (dense_rank() OVER (ORDER BY name = 'income', category NULLS LAST) - 1)::INT AS place
    FROM cells
)
SELECT profile_id, (SELECT max(place) + 1 FROM flags) AS width, list(place ORDER BY place) AS hot_positions,
    list(flag_name ORDER BY place) AS hot_names
FROM flags
GROUP BY profile_id
