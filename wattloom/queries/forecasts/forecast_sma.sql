WITH totals AS {daily_totals}
SELECT today.meter_id, today.date + 1 AS forecast_date,
    round((avg(today.total_kwh) OVER last_seven)::DECIMAL(38, 9), 3)::DOUBLE AS forecast_kwh,
    least(today.step, 7)::INTEGER AS days_used, tomorrow.total_kwh AS actual_kwh
FROM totals AS today
LEFT JOIN totals AS tomorrow ON tomorrow.meter_id = today.meter_id AND tomorrow.date = today.date + 1
WINDOW last_seven AS (PARTITION BY today.meter_id ORDER BY today.date ROWS 6 PRECEDING)
