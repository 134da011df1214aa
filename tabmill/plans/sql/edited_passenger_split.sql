SELECT passenger_id,
    CASE WHEN passenger_id IN (SELECT passenger_id FROM passenger_edits) THEN 'edited' ELSE 'untouched' END AS subset,
    full_name, pclass
FROM passengers
