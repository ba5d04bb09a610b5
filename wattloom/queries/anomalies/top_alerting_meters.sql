WITH meters AS (
    SELECT city, strftime(timestamp, '%Y-%m') AS month, meter_id,
        count(*) FILTER (severity = 'HIGH') AS high_alerts, count(*) FILTER (severity = 'MEDIUM') AS medium_alerts,
        count(*) AS alerts, max(timestamp) AS last_alert
    FROM {gold_anomaly_alerts} LEFT JOIN {typed_households} USING (household_id)
    GROUP BY ALL
)
SELECT city, month,
    (row_number() OVER (
        PARTITION BY city, month ORDER BY high_alerts DESC, medium_alerts DESC, alerts DESC, meter_id
    ))::INTEGER AS position,
    meter_id, high_alerts, medium_alerts, alerts, last_alert
FROM meters
QUALIFY position <= 10
