SELECT meter_id, household_id, timestamp, units_consumed,
    avg(units_consumed) OVER last_week AS expected_value, count(*) OVER last_week AS history_rows
FROM {stream_dedup_readings}
WINDOW last_week AS (PARTITION BY meter_id ORDER BY epoch(timestamp) RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
QUALIFY units_consumed - 3 * expected_value > 1e-9
