WITH rewritten AS (
    SELECT * REPLACE (
        CASE WHEN regexp_full_match(reading_time, '\d\d/\d\d/\d\d\d\d \d\d:\d\d')
            THEN concat(reading_time[7:10], '-', reading_time[4:5], '-', reading_time[1:2], reading_time[11:16], ':00')
            ELSE replace(reading_time, 'T', ' ') END AS reading_time,
        replace(if(ends_with(units_consumed, ' kWh'), left(units_consumed, -4), units_consumed), ',', '.')
            AS units_consumed
    )
    FROM {quarantine_bad_readings}
), mended AS (
    SELECT * FROM {typed_arrivals over rewritten} WHERE meter_id <> '' AND timestamp IS NOT NULL AND number >= 0
)
SELECT mended.meter_id, coalesce(nullif(mended.household_id, ''), silver.household_id) AS household_id,
    mended.timestamp, number AS units_consumed, ingestion_time, source_file,
    CASE WHEN silver.timestamp IS DISTINCT FROM mended.timestamp THEN 'ABSENT'
        WHEN is_valid THEN 'VALID' ELSE 'INVALID' END AS silver_state
FROM mended ASOF LEFT JOIN {imputed_readings} AS silver
    ON mended.meter_id = silver.meter_id AND mended.timestamp >= silver.timestamp
WHERE coalesce(nullif(mended.household_id, ''), silver.household_id) IS NOT NULL
