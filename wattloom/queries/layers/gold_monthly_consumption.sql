SELECT household_id, strftime(date, '%Y-%m') AS month,
    sum(total_kwh_daily) AS total_kwh_monthly, avg(total_kwh_daily) AS avg_daily_kwh,
    sum(anomaly_count)::BIGINT AS total_anomalies, count(*) AS days_recorded,
    round((sum(anomaly_count) / (count(*) * 24))::DECIMAL(38, 9), 4)::DOUBLE AS anomaly_rate
FROM {gold_daily_consumption}
GROUP BY ALL
