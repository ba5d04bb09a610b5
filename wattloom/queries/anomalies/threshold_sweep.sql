WITH trials AS (
    SELECT 'SPIKE' AS anomaly_type, unnest([2, 2.5, 3, 4, 5, 6])::DOUBLE AS threshold
    UNION ALL SELECT 'ZERO_EXTENDED', unnest([1, 2, 3, 4, 6, 12])
    UNION ALL SELECT 'DEVIATION', unnest([1.5, 2, 2.5, 3])
), readings AS (
    SELECT *, unnest(['SPIKE', 'ZERO_EXTENDED', 'DEVIATION']) AS anomaly_type
    FROM {measured_readings} FULL JOIN {final_verdicts} USING (meter_id, timestamp)
), tried AS (
    SELECT anomaly_type, threshold, verdict, coalesce(CASE anomaly_type
        WHEN 'SPIKE' THEN units_consumed - threshold * rolling_avg_7d > 1e-9
        WHEN 'ZERO_EXTENDED' THEN zero_run_length >= threshold
        ELSE abs(units_consumed - pattern_mean) - threshold * pattern_stddev > 1e-9
    END, false) AS flagged
    FROM trials LEFT JOIN readings USING (anomaly_type)
), scored AS (
    SELECT anomaly_type, threshold, count(*) FILTER (flagged) AS flagged_rows,
        count(*) FILTER (flagged AND verdict = anomaly_type) AS hits,
        count(*) FILTER (NOT flagged AND verdict = anomaly_type) AS misses,
        count(*) FILTER (flagged AND verdict <> anomaly_type) AS false_alarms,
        CASE WHEN hits = 0 THEN 0 ELSE 2 * hits / (2 * hits + misses + false_alarms) END AS f1
    FROM tried
    GROUP BY anomaly_type, threshold
)
SELECT *, row_number() OVER (PARTITION BY anomaly_type ORDER BY f1 DESC, threshold DESC) = 1 AS is_best FROM scored
