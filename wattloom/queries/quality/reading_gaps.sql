SELECT meter_id, gap_start, gap_end, missing_hours, household_id FROM {readings_before_gaps}
