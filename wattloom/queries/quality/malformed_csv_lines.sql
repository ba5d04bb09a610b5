SELECT source_file, line_no,
    CASE WHEN line_text = header THEN 'REPEATED_HEADER' WHEN len(fields) < 4 THEN 'TOO_FEW_FIELDS'
        ELSE 'TOO_MANY_FIELDS' END AS problem,
    len(fields)::INTEGER AS field_count, line_text
FROM {data_lines}
WHERE line_text = header OR len(fields) <> 4
