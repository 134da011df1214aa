WITH entries AS (
    SELECT profile_id, 'pay_' || generate_subscripts(payments, 1) AS entry_key, unnest(payments) AS payment
    FROM passenger_profiles
), overrides AS (
    SELECT profile_id, unnest(['pay_1', 'fee']) AS entry_key, unnest([0, 5]::DOUBLE[]) AS override
    FROM passenger_profiles
)
SELECT profile_id, entry_key, coalesce(override, nullif(payment, 'NaN'::DOUBLE)) AS amount,
    nullif(payment, 'NaN'::DOUBLE) AS original_amount, (count(*) OVER (PARTITION BY profile_id))::INT AS n_entries
FROM entries FULL JOIN overrides USING (profile_id, entry_key)
