SELECT meter_id, household_id, timestamp, number AS units_consumed, ingestion_time
FROM {usable_arrivals}
WHERE number >= 0 AND date_diff('second', timestamp, date_trunc('second', ingestion_time)) BETWEEN 0 AND 86400
QUALIFY row_number() OVER (PARTITION BY meter_id, timestamp ORDER BY ingestion_time, number DESC, household_id) = 1
