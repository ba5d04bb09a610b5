SELECT meter_id, hour_of_week, count(*) AS readings, avg(units_consumed) AS mean_kwh,
    CASE WHEN min(units_consumed) = max(units_consumed) THEN 0 ELSE stddev_pop(units_consumed) END AS stddev_kwh,
    count(*) FILTER (is_deviation) AS deviation_rows
FROM {silver_clean}
GROUP BY meter_id, hour_of_week
