SELECT nullif(meter_id, '') AS meter_id, nullif(household_id, '') AS household_id,
    nullif(reading_time, '') AS timestamp, nullif(units_consumed, '') AS units_consumed,
    ingestion_time AS _ingestion_time, ingestion_time::DATE AS _ingestion_date, source_file AS _source_file
FROM meter_readings
