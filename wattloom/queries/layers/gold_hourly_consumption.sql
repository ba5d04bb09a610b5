SELECT meter_id, date_trunc('hour', timestamp - INTERVAL 30 MINUTE) + INTERVAL 30 MINUTE AS hour_start,
    avg(units_consumed) AS avg_kwh, min(units_consumed) AS min_kwh,
    max(units_consumed) AS max_kwh, sum(units_consumed) AS sum_kwh
FROM {imputed_readings}
GROUP BY ALL
