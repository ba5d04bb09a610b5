SELECT count(*) AS total_rows, count(*) FILTER (NOT is_valid) AS invalid_rows,
    count(*) FILTER (is_imputed) AS imputed_rows, count(*) FILTER (is_spike) AS spike_rows,
    count(*) FILTER (is_zero_extended) AS zero_extended_rows, count(*) FILTER (is_deviation) AS deviation_rows
FROM {silver_clean}
