SELECT DISTINCT * FROM fact_trans
