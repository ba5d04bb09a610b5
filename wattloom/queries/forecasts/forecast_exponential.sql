SELECT levels.meter_id, levels.date + 1 AS forecast_date, level AS forecast_kwh, total_kwh AS actual_kwh
FROM {smoothed_levels} AS levels
LEFT JOIN {daily_totals} AS tomorrow ON tomorrow.meter_id = levels.meter_id AND tomorrow.date = levels.date + 1
WHERE alpha = 0.3
