SELECT meter_id, reading_at AS timestamp, verdict
FROM anomaly_labels
WHERE meter_id <> '' AND reading_at IS NOT NULL AND verdict IN ('NORMAL', 'SPIKE', 'ZERO_EXTENDED', 'DEVIATION')
QUALIFY row_number() OVER (PARTITION BY meter_id, reading_at ORDER BY reviewed_at DESC, label_id DESC) = 1
