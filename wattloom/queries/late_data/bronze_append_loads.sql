SELECT meter_id, household_id, reading_time AS timestamp, units_consumed,
    ingestion_time AS _ingestion_time, ingestion_time::DATE AS _ingestion_date, source_file AS _source_file
FROM {all_arrivals}
