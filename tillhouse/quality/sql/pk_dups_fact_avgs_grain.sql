SELECT * FROM fact_avgs QUALIFY count(*) OVER (PARTITION BY fscldt_id, sku_id) > 1
