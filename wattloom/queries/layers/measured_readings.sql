-- Imputed readings with what the three anomaly rules measure.
WITH measured AS (
    SELECT *,
        avg(units_consumed) OVER last_week AS rolling_avg_7d,
        count(*) FILTER (units_consumed <> 0) OVER (PARTITION BY meter_id ORDER BY timestamp) AS zero_run,
        avg(units_consumed) OVER same_hour AS pattern_mean,
        stddev_pop(units_consumed) OVER same_hour AS pattern_stddev
    FROM {imputed_readings}
    WINDOW same_hour AS (PARTITION BY meter_id, hour_of_week),
        last_week AS (PARTITION BY meter_id ORDER BY epoch(timestamp) RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING)
)
SELECT *,
    CASE WHEN units_consumed = 0
        THEN count(*) FILTER (units_consumed = 0) OVER (PARTITION BY meter_id, zero_run) ELSE 0 END AS zero_run_length
FROM measured
