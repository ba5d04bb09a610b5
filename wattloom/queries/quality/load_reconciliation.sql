WITH fates AS (
    SELECT ingestion_time, number, place FROM {usable_arrivals}
    UNION ALL
    SELECT ingestion_time, number, 0 FROM {typed_arrivals}
    WHERE coalesce(meter_id, '') = '' OR coalesce(household_id, '') = '' OR timestamp IS NULL
)
SELECT ingestion_time::DATE AS ingestion_date, count(*) AS received_rows,
    count(*) FILTER (place = 0) AS dropped_rows, count(*) FILTER (place > 1) AS superseded_rows,
    count(*) FILTER (place = 1) AS kept_rows,
    count(*) FILTER (place = 1 AND (number IS NULL OR number < 0)) AS kept_invalid_rows,
    coalesce(sum(number) FILTER (place = 1 AND number >= 0), 0) AS kept_valid_kwh
FROM fates
GROUP BY ALL
