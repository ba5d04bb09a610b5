WITH readings AS (
    SELECT *, sum(units_consumed) OVER (PARTITION BY household_id, date_trunc('hour', timestamp)) AS hour_kwh
    FROM {imputed_readings}
)
SELECT household_id, strftime(timestamp, '%Y-%m') AS month, sum(units_consumed) AS total_kwh,
    coalesce(sum(units_consumed) FILTER (hour(timestamp) BETWEEN 6 AND 17), 0) AS day_kwh,
    coalesce(sum(units_consumed) FILTER (hour(timestamp) BETWEEN 18 AND 21), 0) AS peak_kwh,
    coalesce(sum(units_consumed) FILTER (hour(timestamp) NOT BETWEEN 6 AND 21), 0) AS night_kwh,
    coalesce(sum(units_consumed) FILTER (NOT is_valid), 0) AS estimated_kwh,
    count(*) FILTER (NOT is_valid) AS estimated_readings,
    max(hour_kwh) AS max_hour_kwh, count(DISTINCT meter_id) AS meters
FROM readings
GROUP BY ALL
