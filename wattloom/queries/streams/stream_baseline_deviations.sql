WITH delivered AS {new_file_arrivals},
readings AS (
    SELECT *, dayofweek(timestamp) * 24 + hour(timestamp) AS hour_of_week FROM {usable_arrivals over delivered}
)
SELECT DISTINCT meter_id, timestamp, number AS units_consumed,
    mean_kwh AS expected_value, (number - mean_kwh) / stddev_kwh AS z_score
FROM readings JOIN {weekly_baseline} AS baseline USING (meter_id, hour_of_week)
WHERE number >= 0 AND baseline.readings >= 6 AND stddev_kwh > 0 AND abs(number - mean_kwh) - 2 * stddev_kwh > 1e-9
