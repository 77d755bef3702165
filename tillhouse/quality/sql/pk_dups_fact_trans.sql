SELECT * FROM fact_trans QUALIFY count(*) OVER (PARTITION BY order_id, line_id) > 1
