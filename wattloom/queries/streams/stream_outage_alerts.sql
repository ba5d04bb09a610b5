WITH numbered AS (
    SELECT *, count(*) FILTER (units_consumed <> 0) OVER in_order AS run, lead(timestamp) OVER in_order AS next_time
    FROM {stream_dedup_readings}
    WINDOW in_order AS (PARTITION BY meter_id ORDER BY timestamp)
)
SELECT meter_id, min(timestamp) AS outage_start, list(timestamp ORDER BY timestamp)[3] AS raised_at,
    max(timestamp) AS outage_end, count(*) AS readings, last(next_time ORDER BY timestamp) AS restored_at
FROM numbered
WHERE units_consumed = 0
GROUP BY meter_id, run
HAVING count(*) >= 3
