WITH peaks AS (
    SELECT *, strftime(hour_start, '%Y-%m') AS month
    FROM {city_hourly_load}
    QUALIFY row_number() OVER (PARTITION BY city, month ORDER BY round(load_kwh, 6) DESC, hour_start) = 1
)
SELECT household_id, month, peaks.city, peaks.hour_start AS peak_hour_start,
    load_kwh AS city_peak_kwh, kwh AS household_kwh, kwh / nullif(load_kwh, 0) AS share
FROM peaks
JOIN {household_hours} AS used ON used.city IS NOT DISTINCT FROM peaks.city AND used.hour_start = peaks.hour_start
