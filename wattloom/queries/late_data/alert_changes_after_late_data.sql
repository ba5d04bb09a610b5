WITH everything AS {all_arrivals}
SELECT meter_id, timestamp, anomaly_type,
    CASE WHEN was.severity IS NULL THEN 'RAISED' WHEN now.severity IS NULL THEN 'WITHDRAWN'
        ELSE 'REGRADED' END AS change,
    was.severity AS old_severity, now.severity AS new_severity,
    was.units_consumed AS old_units, now.units_consumed AS new_units
FROM {gold_anomaly_alerts} AS was
FULL JOIN {gold_anomaly_alerts over everything} AS now USING (meter_id, timestamp, anomaly_type)
WHERE was.severity IS DISTINCT FROM now.severity
