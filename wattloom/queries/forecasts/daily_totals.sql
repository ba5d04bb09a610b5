SELECT meter_id, timestamp::DATE AS date, sum(units_consumed) AS total_kwh,
    row_number() OVER (PARTITION BY meter_id ORDER BY timestamp::DATE) AS step
FROM {imputed_readings}
GROUP BY meter_id, timestamp::DATE
