WITH filled AS (
    SELECT *, coalesce(number >= 0, false) AS is_valid,
        last_value(CASE WHEN number >= 0 THEN number END IGNORE NULLS)
            OVER (PARTITION BY meter_id ORDER BY timestamp) AS fill
    FROM {usable_arrivals}
    WHERE place = 1
)
SELECT meter_id, household_id, city, house_type, avg_daily_consumption, timestamp,
    number AS units_consumed_raw, coalesce(fill, 0) AS units_consumed,
    is_valid, NOT is_valid AND fill IS NOT NULL AS is_imputed,
    (dayofweek(timestamp) * 24 + hour(timestamp))::INTEGER AS hour_of_week
FROM filled LEFT JOIN {typed_households} USING (household_id)
