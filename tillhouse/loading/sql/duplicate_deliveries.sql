WITH files AS (
    SELECT table_name, file_name, min(arrived_at) AS arrived_at,
        list(line_text ORDER BY line_no) FILTER (is_data) AS content
    FROM split_lines
    GROUP BY table_name, file_name
)
SELECT table_name, file_name, len(content) AS data_lines,
    first_value(file_name) OVER (
        PARTITION BY table_name, content ORDER BY arrived_at, file_name
    ) AS first_file,
    first_file <> file_name AS is_resend
FROM files
WHERE len(content) > 0
