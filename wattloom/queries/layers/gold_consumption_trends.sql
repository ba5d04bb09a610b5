WITH latest AS (
    SELECT meter_id, city, house_type
    FROM {imputed_readings}
    QUALIFY row_number() OVER (PARTITION BY meter_id ORDER BY timestamp DESC) = 1
)
SELECT meter_id, city, house_type, date,
    round(daily.total_kwh_daily::DECIMAL(38, 9), 3)::DOUBLE AS total_kwh_daily,
    round(daily.avg_hourly_kwh::DECIMAL(38, 9), 3)::DOUBLE AS avg_hourly_kwh,
    peak_hour,
    round((avg(daily.total_kwh_daily) OVER last_seven)::DECIMAL(38, 9), 3)::DOUBLE AS sma_7day,
    anomaly_count
FROM {gold_daily_consumption} AS daily JOIN latest USING (meter_id)
WINDOW last_seven AS (PARTITION BY meter_id ORDER BY date, household_id ROWS 6 PRECEDING)
