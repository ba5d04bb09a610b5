WITH raised AS (
    SELECT meter_id, household_id, timestamp, units_consumed,
        coalesce(rolling_avg_7d, avg_daily_consumption / 24) AS expected_value,
        unnest([
            CASE WHEN is_spike THEN 'SPIKE' END,
            CASE WHEN is_zero_extended THEN 'ZERO_EXTENDED' END,
            CASE WHEN is_deviation THEN 'DEVIATION' END
        ]) AS anomaly_type
    FROM {silver_clean}
), sized AS (
    SELECT *, CASE WHEN expected_value > 1e-9
        THEN round(((units_consumed - expected_value) / expected_value * 100)::DECIMAL(38, 9), 2)::DOUBLE
        END AS deviation_pct
    FROM raised
    WHERE anomaly_type IS NOT NULL
)
SELECT *,
    CASE WHEN abs(deviation_pct) >= 200 THEN 'HIGH' WHEN abs(deviation_pct) >= 75 THEN 'MEDIUM'
        ELSE 'LOW' END AS severity
FROM sized
