WITH compared AS (
    SELECT meter_id, timestamp, units_consumed, count(*) OVER past AS history_rows,
        avg(units_consumed) OVER past AS expected_value, stddev_pop(units_consumed) OVER past AS stddev_kwh,
        min(units_consumed) OVER past < max(units_consumed) OVER past AS varies
    FROM {imputed_readings}
    WINDOW past AS (
        PARTITION BY meter_id, hour_of_week ORDER BY timestamp::DATE
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
    )
)
SELECT * EXCLUDE (varies), (units_consumed - expected_value) / stddev_kwh AS z_score
FROM compared
WHERE history_rows >= 4 AND varies AND abs(units_consumed - expected_value) - 2 * stddev_kwh > 1e-9
