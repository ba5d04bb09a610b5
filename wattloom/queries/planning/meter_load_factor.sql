WITH totals AS (
    SELECT meter_id, date_trunc('hour', timestamp) AS hour_start, sum(units_consumed) AS kwh
    FROM {imputed_readings}
    GROUP BY ALL
)
SELECT meter_id, strftime(hour_start, '%Y-%m') AS month, count(*) AS hours, avg(kwh) AS mean_hour_kwh,
    first(kwh ORDER BY round(kwh, 6) DESC, hour_start) AS peak_hour_kwh,
    first(hour_start ORDER BY round(kwh, 6) DESC, hour_start) AS peak_hour_start,
    mean_hour_kwh / nullif(peak_hour_kwh, 0) AS load_factor
FROM totals
GROUP BY meter_id, month
