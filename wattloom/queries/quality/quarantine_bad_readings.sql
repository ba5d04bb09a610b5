WITH judged AS (
    SELECT meter_id, household_id, reading_time, units_consumed, ingestion_time, source_file,
        CASE
            WHEN timestamp IS NULL THEN 'BAD_TIMESTAMP'
            WHEN coalesce(meter_id, '') = '' THEN 'MISSING_METER'
            WHEN coalesce(household_id, '') = '' THEN 'MISSING_HOUSEHOLD'
            WHEN coalesce(units_consumed, '') = '' THEN 'MISSING_VALUE'
            WHEN number IS NULL THEN 'NOT_A_NUMBER'
            WHEN number < 0 THEN 'NEGATIVE_VALUE'
        END AS reason
    FROM {typed_arrivals}
)
SELECT *, reason IN ('BAD_TIMESTAMP', 'MISSING_METER', 'MISSING_HOUSEHOLD') AS is_dropped
FROM judged
WHERE reason IS NOT NULL
