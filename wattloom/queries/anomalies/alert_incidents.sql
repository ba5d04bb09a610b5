WITH paused AS (
    SELECT *, timestamp > lag(timestamp) OVER (PARTITION BY meter_id ORDER BY timestamp) + INTERVAL 3 HOUR AS is_new
    FROM {gold_anomaly_alerts}
), numbered AS (
    SELECT *, count(*) FILTER (is_new) OVER (PARTITION BY meter_id ORDER BY timestamp) AS incident FROM paused
)
SELECT meter_id, min(timestamp) AS incident_start, max(timestamp) AS incident_end,
    count(*) AS alerts, count(DISTINCT timestamp) AS readings,
    string_agg(DISTINCT anomaly_type, ',' ORDER BY anomaly_type) AS anomaly_types,
    arg_max(severity, list_position(['LOW', 'MEDIUM', 'HIGH'], severity)) AS severity,
    max(abs(deviation_pct)) AS max_abs_deviation_pct
FROM numbered
GROUP BY meter_id, incident
