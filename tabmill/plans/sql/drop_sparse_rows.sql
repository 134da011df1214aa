SELECT reading_id, station_id, date_time,
    nullif(COLUMNS(w.* EXCLUDE (reading_id, station_id, date_time)), 'NaN'::DOUBLE), n_filled
FROM weather_readings AS w
JOIN (SELECT reading_id, count(cell)::INT AS n_filled FROM {{_weather_cells}} GROUP BY reading_id) USING (reading_id)
WHERE n_filled >= 2
