WITH fits AS (
    SELECT meter_id, count(*) AS days, alpha, sqrt(avg(miss * miss)) AS rmse,
        max(date) + 1 AS forecast_date, arg_max(level, step) AS forecast_kwh
    FROM {smoothed_levels}
    GROUP BY meter_id, alpha
    HAVING count(*) >= 8
    QUALIFY rmse - min(rmse) OVER (PARTITION BY meter_id) <= 1e-9
)
SELECT meter_id, days, alpha, if(rmse < 1e-9, 0, rmse) AS rmse_kwh, forecast_date, forecast_kwh
FROM fits
QUALIFY alpha = min(alpha) OVER (PARTITION BY meter_id)
