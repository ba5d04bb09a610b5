WITH errors AS (
    SELECT meter_id, count(*) AS days_scored,
        avg(abs(sma.actual_kwh - sma.forecast_kwh) / sma.actual_kwh * 100) AS by_sma,
        avg(abs(sma.actual_kwh - smoothed.forecast_kwh) / sma.actual_kwh * 100) AS by_smoothing
    FROM {forecast_sma} AS sma JOIN {forecast_exponential} AS smoothed USING (meter_id, forecast_date)
    WHERE sma.actual_kwh > 0
    GROUP BY meter_id
)
SELECT meter_id, days_scored, if(by_sma < 1e-9, 0, by_sma) AS sma_mape,
    if(by_smoothing < 1e-9, 0, by_smoothing) AS exponential_mape,
    if(sma_mape - exponential_mape > 1e-9, 'EXPONENTIAL', 'SMA') AS better_method
FROM errors
