SELECT meter_id, timestamp, count(*) AS copies, count(DISTINCT number) AS distinct_values,
    min(number) AS min_units, max(number) AS max_units, max(number) FILTER (place = 1) AS kept_units,
    coalesce(kept_units, -1) < 0 AND coalesce(max_units, -1) >= 0 AS valid_copy_lost,
    min(ingestion_time) AS first_ingested, max(ingestion_time) AS last_ingested
FROM {usable_arrivals}
GROUP BY meter_id, timestamp
HAVING count(*) > 1
