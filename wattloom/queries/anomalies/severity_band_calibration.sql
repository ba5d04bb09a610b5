WITH banded AS (
    SELECT *, list_max(
        [band FOR band IN [0, 25, 50, 75, 100, 150, 200, 300, 500] IF band <= coalesce(abs(deviation_pct), 0)]
    ) AS band_from
    FROM {gold_anomaly_alerts} LEFT JOIN {final_verdicts} USING (meter_id, timestamp)
)
SELECT anomaly_type, band_from, severity, count(*) AS alerts, count(verdict) AS reviewed,
    count(*) FILTER (verdict <> 'NORMAL') AS confirmed, confirmed / nullif(reviewed, 0) AS confirmed_share
FROM banded
GROUP BY anomaly_type, band_from, severity
