WITH lists AS (
    SELECT profile_id, list_filter(payments, lambda x: NOT isnan(x)) AS a, [100, 50] || list_append(a, 0)[2:] AS b
    FROM passenger_profiles
    WHERE payments IS NOT NULL
)
SELECT profile_id, len(a)::INT AS n_values, a[1] AS first_payment, a[-1] AS last_payment, a[2:3] AS middle,
    list_filter(b, lambda x, i: i IS DISTINCT FROM list_position(b, 0)) AS edited,
    a || a AS doubled, list_sort(a) AS rising, list_reverse_sort(a) AS falling
FROM lists
