WITH target AS (SELECT * FROM {usable_arrivals} WHERE place = 1),
source AS (SELECT * FROM {usable_arrivals over late_readings} WHERE place = 1),
judged AS (
    SELECT meter_id, timestamp, target.number AS units_before, source.number AS offered,
        CASE
            WHEN timestamp < (SELECT max(ingestion_time) - INTERVAL 7 DAY FROM meter_readings) THEN 'TOO_LATE'
            WHEN target.ingestion_time IS NULL THEN 'INSERT'
            WHEN source.ingestion_time > target.ingestion_time THEN 'UPDATE'
            ELSE 'STALE'
        END AS action
    FROM source LEFT JOIN target USING (meter_id, timestamp)
)
SELECT meter_id, timestamp, action, units_before,
    CASE WHEN action IN ('INSERT', 'UPDATE') THEN offered ELSE units_before END AS units_after
FROM judged
