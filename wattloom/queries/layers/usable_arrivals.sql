-- The rows with both ids and a time, and each one's place among the copies of its reading.
SELECT meter_id, household_id, timestamp, number, ingestion_time, source_file,
    row_number() OVER (
        PARTITION BY meter_id, timestamp ORDER BY ingestion_time DESC, number DESC NULLS LAST, household_id
    ) AS place
FROM {typed_arrivals}
WHERE meter_id <> '' AND household_id <> '' AND timestamp IS NOT NULL
