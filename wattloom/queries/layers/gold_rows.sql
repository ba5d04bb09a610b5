-- Every row of the five Gold tables, reduced to its period as text and its energy.
SELECT 'hourly_consumption' AS table_name, hour_start::VARCHAR AS period, sum_kwh AS kwh FROM {gold_hourly_consumption}
UNION ALL SELECT 'daily_consumption', date::VARCHAR, total_kwh_daily FROM {gold_daily_consumption}
UNION ALL SELECT 'monthly_consumption', month, total_kwh_monthly FROM {gold_monthly_consumption}
UNION ALL SELECT 'consumption_trends', date::VARCHAR, total_kwh_daily FROM {gold_consumption_trends}
UNION ALL SELECT 'anomaly_alerts', timestamp::VARCHAR, units_consumed FROM {gold_anomaly_alerts}
