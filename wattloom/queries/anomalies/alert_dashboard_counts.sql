SELECT city, timestamp::DATE AS date, count(DISTINCT meter_id) AS reporting_meters,
    count(DISTINCT meter_id) FILTER (anomaly_type IS NOT NULL) AS alerted_meters,
    count(*) FILTER (anomaly_type = 'SPIKE') AS spike_alerts,
    count(*) FILTER (anomaly_type = 'ZERO_EXTENDED') AS zero_extended_alerts,
    count(*) FILTER (anomaly_type = 'DEVIATION') AS deviation_alerts,
    count(*) FILTER (severity = 'HIGH') AS high_alerts,
    count(*) FILTER (severity = 'MEDIUM') AS medium_alerts,
    count(*) FILTER (severity = 'LOW') AS low_alerts
FROM {imputed_readings} LEFT JOIN {gold_anomaly_alerts} USING (meter_id, timestamp)
GROUP BY ALL
