WITH peaked AS (
    SELECT *, first_value(hour(timestamp))
        OVER (PARTITION BY meter_id, timestamp::DATE ORDER BY units_consumed DESC, timestamp) AS peak
    FROM {silver_clean}
)
SELECT meter_id, timestamp::DATE AS date, household_id,
    sum(units_consumed) AS total_kwh_daily, avg(units_consumed) AS avg_hourly_kwh,
    sum(is_spike::INTEGER + is_zero_extended::INTEGER + is_deviation::INTEGER)::BIGINT AS anomaly_count,
    peak::INTEGER AS peak_hour
FROM peaked
GROUP BY ALL
