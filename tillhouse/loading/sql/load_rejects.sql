SELECT table_name, file_name, line_no, reason, len(f)::INTEGER AS field_count, line_text
FROM judged_lines
WHERE reason IS NOT NULL
