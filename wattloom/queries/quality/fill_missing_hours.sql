SELECT meter_id, household_id, timestamp, units_consumed, is_imputed, false AS is_added FROM {imputed_readings}
UNION ALL
SELECT meter_id, household_id, unnest(range(gap_start, gap_end, INTERVAL 1 HOUR)),
    units_consumed, is_valid OR is_imputed, true
FROM {readings_before_gaps}
WHERE missing_hours <= 168
