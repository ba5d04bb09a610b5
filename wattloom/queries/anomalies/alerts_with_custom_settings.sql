WITH measured AS (
    SELECT *, avg(units_consumed) OVER last_days AS rolling_mean, count(*) OVER last_days AS history_rows
    FROM {measured_readings}
    WINDOW last_days AS (PARTITION BY meter_id ORDER BY epoch(timestamp) RANGE BETWEEN 259200 PRECEDING AND 1 PRECEDING)
), raised AS (
    SELECT meter_id, household_id, timestamp, units_consumed,
        coalesce(rolling_mean, avg_daily_consumption / 24) AS expected_value,
        unnest([
            CASE WHEN history_rows >= 24 AND units_consumed - 4 * rolling_mean > 1e-9 THEN 'SPIKE' END,
            CASE WHEN zero_run_length >= 6 THEN 'ZERO_EXTENDED' END,
            CASE WHEN abs(units_consumed - pattern_mean) - 2.5 * pattern_stddev > 1e-9 THEN 'DEVIATION' END
        ]) AS anomaly_type
    FROM measured
), sized AS (
    SELECT *, CASE WHEN expected_value > 1e-9
        THEN round(((units_consumed - expected_value) / expected_value * 100)::DECIMAL(38, 9), 2)::DOUBLE
        END AS deviation_pct
    FROM raised
    WHERE anomaly_type IS NOT NULL
)
SELECT *,
    CASE WHEN abs(deviation_pct) >= 300 THEN 'HIGH' WHEN abs(deviation_pct) >= 100 THEN 'MEDIUM'
        ELSE 'LOW' END AS severity
FROM sized
