WITH affected AS (
    SELECT city, date_trunc('hour', timestamp) AS hour,
        list(DISTINCT meter_id) FILTER (is_zero_extended) AS dark, count(DISTINCT meter_id) AS reporting
    FROM {silver_clean}
    WHERE city IS NOT NULL
    GROUP BY ALL
    HAVING len(dark) >= 2 AND 5 * len(dark) >= reporting
), numbered AS (
    SELECT *, epoch(hour) / 3600 - row_number() OVER (PARTITION BY city ORDER BY hour) AS stretch FROM affected
)
SELECT city, min(hour) AS outage_start, max(hour) + INTERVAL 1 HOUR AS outage_end, count(*) AS hours,
    max(len(dark)) AS peak_dark_meters, list_unique(flatten(list(dark)))::BIGINT AS meters_affected
FROM numbered
GROUP BY city, stretch
