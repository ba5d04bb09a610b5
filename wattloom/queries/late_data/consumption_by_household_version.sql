WITH winners AS (
    SELECT * FROM household_updates
    WHERE household_id <> ''
    QUALIFY row_number() OVER (PARTITION BY household_id, updated_at ORDER BY update_id DESC) = 1
), readings AS {imputed_readings}, records AS (
    SELECT household_id, updated_at AS valid_from, city, house_type, avg_daily_consumption FROM winners
    UNION ALL BY NAME
    SELECT * FROM (SELECT DISTINCT household_id FROM readings) LEFT JOIN household_info USING (household_id)
), versions AS (
    SELECT household_id, valid_from,
        lead(valid_from) OVER (PARTITION BY household_id ORDER BY valid_from NULLS FIRST) AS valid_to,
        nullif(city, '') AS city, nullif(house_type, '') AS house_type,
        CASE WHEN regexp_full_match(avg_daily_consumption, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
                AND isfinite(TRY_CAST(avg_daily_consumption AS DOUBLE))
            THEN TRY_CAST(avg_daily_consumption AS DOUBLE) + 0.0 END AS avg_daily_consumption
    FROM records
)
SELECT versions.household_id, valid_from, strftime(timestamp, '%Y-%m') AS month, valid_to,
    versions.city, versions.house_type, versions.avg_daily_consumption,
    count(*) AS readings, sum(units_consumed) AS total_kwh
FROM readings JOIN versions ON readings.household_id = versions.household_id
    AND coalesce(timestamp >= valid_from, true) AND coalesce(timestamp < valid_to, true)
GROUP BY ALL
