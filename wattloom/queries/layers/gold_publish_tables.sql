SELECT report AS table_name, row_count, total_kwh FROM {export_gold_reports}
