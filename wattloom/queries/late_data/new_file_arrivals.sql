SELECT meter_id, household_id, timestamp AS reading_time, units_consumed,
    _ingestion_time AS ingestion_time, _source_file AS source_file
FROM {bronze_ingest}
