WITH windowed AS (
    SELECT city, units_consumed, date_trunc('hour', timestamp) - to_hours(unnest([0, 1, 2])) AS window_start
    FROM {stream_dedup_readings} LEFT JOIN {typed_households} USING (household_id)
)
SELECT city, window_start, window_start + INTERVAL 3 HOUR AS window_end,
    count(*) AS readings, sum(units_consumed) AS load_kwh, max(units_consumed) AS max_reading_kwh
FROM windowed
GROUP BY ALL
