SELECT table_name, member_id, count(DISTINCT (label, parent_id)) AS variants,
    count(DISTINCT [label]) AS labels, count(DISTINCT [parent_id]) AS parents,
    count(*) AS source_rows
FROM level_members
GROUP BY table_name, member_id
HAVING variants > 1
