WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY meter_id, units_consumed ORDER BY timestamp) AS run
    FROM {imputed_readings}
    WHERE is_valid
)
SELECT meter_id, min(timestamp) AS run_start, max(timestamp) AS run_end, count(*) AS readings, units_consumed
FROM numbered
WHERE units_consumed > 0
GROUP BY meter_id, units_consumed, run
HAVING count(*) >= 6
