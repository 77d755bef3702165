SELECT *, (sum(votes) OVER (PARTITION BY table_name, member_id) - votes)::BIGINT AS overruled
FROM (SELECT *, count(*) AS votes FROM level_members WHERE member_id <> '' GROUP BY ALL)
QUALIFY row_number() OVER (
    PARTITION BY table_name, member_id
    ORDER BY votes DESC, label DESC NULLS LAST, parent_id DESC NULLS LAST
) = 1
