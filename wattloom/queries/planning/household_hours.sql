SELECT household_id, city, house_type, date_trunc('hour', timestamp) AS hour_start, sum(units_consumed) AS kwh
FROM {imputed_readings}
GROUP BY ALL
