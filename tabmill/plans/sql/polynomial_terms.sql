SELECT passenger_id, survived, [1.0] || f || flatten([[f[i] * x FOR x IN f[i:]] FOR i IN range(1, 9)]) AS terms
FROM (SELECT *, [f1, f2, f3, f4, f5, f6, f7, f8] AS f FROM prepared_passengers)
WHERE len([x FOR x IN f IF isfinite(x)]) = 8
