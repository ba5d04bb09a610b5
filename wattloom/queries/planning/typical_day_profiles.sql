WITH profiles AS (
    SELECT house_type, CASE WHEN dayofweek(hour_start) IN (0, 6) THEN 'WEEKEND' ELSE 'WEEKDAY' END AS day_type,
        hour(hour_start)::INTEGER AS hour_of_day, count(*) AS household_hours, avg(kwh) AS mean_kwh,
        list(kwh ORDER BY kwh) AS totals
    FROM {household_hours}
    GROUP BY ALL
)
SELECT * EXCLUDE (totals), totals[(10 * household_hours + 99) // 100] AS p10_kwh,
    totals[(50 * household_hours + 99) // 100] AS median_kwh, totals[(90 * household_hours + 99) // 100] AS p90_kwh
FROM profiles
