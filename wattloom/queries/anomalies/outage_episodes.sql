WITH followed AS (
    SELECT *, lead(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) AS next_time FROM {measured_readings}
)
SELECT meter_id, min(timestamp) AS outage_start, max(timestamp) AS outage_end,
    first(household_id ORDER BY timestamp) AS household_id, count(*) AS readings,
    last(next_time ORDER BY timestamp) AS restored_at,
    count(*) * first(rolling_avg_7d ORDER BY timestamp) AS lost_kwh
FROM followed
WHERE zero_run_length >= 3
GROUP BY meter_id, zero_run
