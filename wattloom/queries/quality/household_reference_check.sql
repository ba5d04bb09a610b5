WITH activity AS (
    SELECT household_id, count(*) AS readings, count(DISTINCT meter_id) AS meters FROM {imputed_readings} GROUP BY ALL
), listed AS {typed_households},
issues AS (
    SELECT household_id, 'UNKNOWN_HOUSEHOLD' AS issue FROM activity ANTI JOIN listed USING (household_id)
    UNION ALL SELECT household_id, 'NO_READINGS' FROM listed ANTI JOIN activity USING (household_id)
    UNION ALL SELECT household_id, 'MISSING_CITY' FROM listed WHERE city IS NULL
    UNION ALL SELECT household_id, 'MISSING_HOUSE_TYPE' FROM listed WHERE house_type IS NULL
    UNION ALL SELECT household_id, 'BAD_DECLARED_USE' FROM listed WHERE coalesce(avg_daily_consumption, 0) <= 0
)
SELECT household_id, issue, coalesce(readings, 0) AS readings, coalesce(meters, 0) AS meters
FROM issues LEFT JOIN activity USING (household_id)
