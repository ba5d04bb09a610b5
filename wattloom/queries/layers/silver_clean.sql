SELECT meter_id, household_id, city, house_type, avg_daily_consumption, timestamp,
    units_consumed_raw, units_consumed, is_valid, is_imputed, rolling_avg_7d,
    coalesce(units_consumed - 3 * rolling_avg_7d > 1e-9, false) AS is_spike,
    zero_run_length >= 3 AS is_zero_extended,
    abs(units_consumed - pattern_mean) - 2 * pattern_stddev > 1e-9 AS is_deviation,
    hour_of_week
FROM {measured_readings}
