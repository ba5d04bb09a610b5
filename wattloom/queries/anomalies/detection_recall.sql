SELECT anomaly_type, hits, misses, false_alarms,
    hits / nullif(hits + misses, 0) AS recall, hits / nullif(hits + false_alarms, 0) AS precision
FROM {threshold_sweep}
WHERE threshold = CASE anomaly_type WHEN 'DEVIATION' THEN 2 ELSE 3 END
