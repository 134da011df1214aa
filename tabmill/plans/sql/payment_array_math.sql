SELECT profile_id,
    [x + 100 FOR x IN a] AS plus_100,
    [x * x FOR x IN a] AS squares,
    [a[i + 1] / nullif(a[i], 0) FOR i IN range(1, len(a))] AS ratios,
    [x FOR x IN a IF x > 50] AS over_50,
    [x FOR x IN a IF x < 0] AS refunds,
    [list_sum(a[:i]) FOR i IN range(1, len(a) + 1)] AS running_sum,
    [list_product([1 + x / 1000 FOR x IN a[:i]]) FOR i IN range(1, len(a) + 1)] AS running_growth
FROM (SELECT *, list_filter(payments, lambda x: isfinite(x)) AS a FROM passenger_profiles)
WHERE payments IS NOT NULL
