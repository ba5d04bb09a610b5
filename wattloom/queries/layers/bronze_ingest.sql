WITH unquoted AS (
    SELECT source_file, [nullif(regexp_replace(field, '^"(.*)"$', '\1'), '') FOR field IN fields] AS fields
    FROM {data_lines}
)
SELECT fields[1] AS meter_id, fields[2] AS household_id, fields[3] AS timestamp, fields[4] AS units_consumed,
    TIMESTAMP '2024-03-06 06:00:00' AS _ingestion_time, DATE '2024-03-06' AS _ingestion_date,
    source_file AS _source_file
FROM unquoted
