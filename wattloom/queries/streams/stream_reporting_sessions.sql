WITH paused AS (
    SELECT *, ingestion_time > INTERVAL 12 HOUR + lag(ingestion_time)
        OVER (PARTITION BY meter_id ORDER BY ingestion_time) AS is_new
    FROM meter_readings
    WHERE meter_id <> ''
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY meter_id ORDER BY ingestion_time) AS session FROM paused
)
SELECT meter_id, min(ingestion_time) AS first_arrival, max(ingestion_time) AS last_arrival, count(*) AS received_rows,
    (SELECT max(ingestion_time) FROM meter_readings) <= last_arrival + INTERVAL 12 HOUR AS is_open
FROM numbered
GROUP BY meter_id, session
