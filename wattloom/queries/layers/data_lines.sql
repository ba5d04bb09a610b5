-- The lines after each file's header, with that header and their fields, quotes and all.
WITH filled AS (
    SELECT *, row_number() OVER in_file AS place, first_value(line_text) OVER in_file AS header
    FROM reading_file_lines
    WHERE trim(line_text, ' ') <> ''
    WINDOW in_file AS (PARTITION BY source_file ORDER BY line_no)
)
SELECT *, regexp_extract_all(line_text || ',', '("[^"]*"|[^,]*),', 1) AS fields
FROM filled
WHERE place > 1
