-- Every received row, with its time and its number where the text has one.
SELECT *,
    CASE WHEN regexp_full_match(reading_time, '\d\d\d\d-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            AND reading_time >= '0001'
        THEN TRY_CAST(reading_time AS TIMESTAMP) END AS timestamp,
    CASE WHEN regexp_full_match(units_consumed, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
            AND isfinite(TRY_CAST(units_consumed AS DOUBLE))
        THEN TRY_CAST(units_consumed AS DOUBLE) + 0.0 END AS number
FROM meter_readings
