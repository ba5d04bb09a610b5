SELECT meter_id, household_id, timestamp, ingestion_time, source_file,
    date_diff('second', timestamp, date_trunc('second', ingestion_time)) AS lateness_seconds,
    lateness_seconds > 86400 AS is_late
FROM {usable_arrivals}
