SELECT table_name, file_name,
    CASE WHEN count(reason) > 0 THEN 'FAILED' ELSE 'FINISHED' END AS status,
    count(*) FILTER (is_data) AS data_lines,
    count(reason) AS bad_lines,
    min(line_no) FILTER (reason IS NOT NULL) AS first_bad_line,
    CASE WHEN count(reason) > 0 THEN 0 ELSE count(*) FILTER (is_data) END AS loaded_rows
FROM judged_lines
GROUP BY table_name, file_name
