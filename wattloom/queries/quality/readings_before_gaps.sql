WITH paired AS (
    SELECT *, date_trunc('hour', timestamp) + INTERVAL 1 HOUR AS gap_start,
        date_trunc('hour', lead(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp)) AS gap_end
    FROM {imputed_readings}
)
SELECT *, date_diff('hour', gap_start, gap_end) AS missing_hours FROM paired WHERE gap_end > gap_start
