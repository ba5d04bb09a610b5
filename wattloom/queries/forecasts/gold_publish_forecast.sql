WITH first_night AS (SELECT * FROM meter_readings WHERE ingestion_time < TIMESTAMP '2024-03-02 01:00:00'),
    second_night AS (SELECT * FROM meter_readings WHERE ingestion_time < TIMESTAMP '2024-03-03 01:00:00'),
    third_night AS (SELECT * FROM meter_readings WHERE ingestion_time < TIMESTAMP '2024-03-04 01:00:00'),
    issued AS (
        SELECT * FROM {forecast_sma over first_night} WHERE forecast_date = DATE '2024-03-02'
        UNION ALL SELECT * FROM {forecast_sma over second_night} WHERE forecast_date = DATE '2024-03-03'
        UNION ALL SELECT * FROM {forecast_sma over third_night} WHERE forecast_date = DATE '2024-03-04'
    )
SELECT issued.meter_id, forecast_date, forecast_date + INTERVAL 1 HOUR AS issued_at, forecast_kwh, days_used,
    total_kwh AS actual_kwh
FROM issued LEFT JOIN {daily_totals over third_night} AS known
    ON known.meter_id = issued.meter_id AND date = forecast_date AND date < DATE '2024-03-04'
