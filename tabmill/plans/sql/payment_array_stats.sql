SELECT profile_id, coalesce(len(a), 0)::INT AS n_values, coalesce(list_sum(a), 0) AS total, list_avg(a) AS mean,
    list_min(a) AS minimum, list_max(a) AS maximum, list_max(a) - list_min(a) AS spread,
    list_var_pop(a) AS variance, list_stddev_pop(a) AS std,
    CASE WHEN len(a) > 0 THEN list_position(payments, list_min(a)) - 1 END AS min_pos,
    CASE WHEN len(a) > 0 THEN list_position(payments, list_max(a)) - 1 END AS max_pos
FROM (SELECT *, list_filter(payments, lambda x: isfinite(x)) AS a FROM passenger_profiles)
