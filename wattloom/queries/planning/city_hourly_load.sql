SELECT city, date_trunc('hour', timestamp) AS hour_start, sum(units_consumed) AS load_kwh,
    count(DISTINCT meter_id) AS meters, load_kwh / meters AS kwh_per_meter,
    coalesce(sum(units_consumed) FILTER (is_imputed), 0) AS imputed_kwh
FROM {imputed_readings}
GROUP BY city, hour_start
