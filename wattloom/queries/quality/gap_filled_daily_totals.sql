SELECT meter_id, timestamp::DATE AS date,
    coalesce(sum(units_consumed) FILTER (NOT is_added AND NOT is_imputed), 0) AS measured_kwh,
    coalesce(sum(units_consumed) FILTER (NOT is_added AND is_imputed), 0) AS imputed_kwh,
    coalesce(sum(units_consumed) FILTER (is_added), 0) AS added_kwh,
    count(*) FILTER (is_added) AS added_hours, sum(units_consumed) AS total_kwh
FROM {fill_missing_hours}
GROUP BY ALL
