WITH newest AS (
    SELECT meter_id, household_id, timestamp AS last_reading,
        date_diff('second', timestamp, (SELECT date_trunc('second', max(ingestion_time)) FROM meter_readings))
            AS silent_seconds
    FROM {usable_arrivals}
    WHERE timestamp <= ingestion_time
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp DESC, household_id) = 1
)
SELECT meter_id, household_id, city, last_reading, silent_seconds
FROM newest LEFT JOIN {typed_households} USING (household_id)
WHERE silent_seconds > 86400
