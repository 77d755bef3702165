SELECT order_id, max(line_id) AS last_line_id,
    count(*) FILTER (line_id IS NULL) AS unnumbered_rows,
    max(line_id) - count(DISTINCT line_id) - unnumbered_rows AS missing_lines
FROM fact_trans
WHERE order_id <> '' AND (line_id > 0 OR line_id IS NULL)
GROUP BY order_id
HAVING missing_lines > 0
