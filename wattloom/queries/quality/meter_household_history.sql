WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY meter_id ORDER BY timestamp)
        - row_number() OVER (PARTITION BY meter_id, household_id ORDER BY timestamp) AS run
    FROM {imputed_readings}
)
SELECT meter_id, min(timestamp) AS valid_from,
    lead(min(timestamp)) OVER (PARTITION BY meter_id ORDER BY min(timestamp)) AS valid_to,
    household_id, count(*) AS readings, sum(units_consumed) AS total_kwh
FROM numbered
GROUP BY meter_id, household_id, run
