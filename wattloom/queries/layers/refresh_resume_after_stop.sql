SELECT 'bronze' AS table_name, count(*) AS row_count, 1 AS written_in_run FROM meter_readings
UNION ALL SELECT 'silver', count(*), 1 FROM {imputed_readings}
UNION ALL SELECT table_name, row_count, 2 FROM {gold_publish_tables}
