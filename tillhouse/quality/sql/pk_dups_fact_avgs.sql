SELECT * FROM fact_avgs QUALIFY count(*) OVER (PARTITION BY sku_id) > 1
