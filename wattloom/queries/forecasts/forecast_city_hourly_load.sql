WITH loads AS {city_hourly_load},
wanted AS (
    SELECT city, hour_start + INTERVAL 7 DAY AS forecast_hour, unnest([0, 7, 14, 21, 28]) AS days_back FROM loads
)
SELECT wanted.city, forecast_hour, avg(load_kwh) FILTER (days_back > 0) AS forecast_kwh,
    (count(*) FILTER (days_back > 0))::INTEGER AS weeks_used,
    min(load_kwh) FILTER (days_back > 0) AS low_kwh, max(load_kwh) FILTER (days_back > 0) AS high_kwh,
    max(load_kwh) FILTER (days_back = 0) AS actual_kwh
FROM wanted
JOIN loads ON loads.city IS NOT DISTINCT FROM wanted.city AND hour_start = forecast_hour - to_days(days_back)
GROUP BY ALL
