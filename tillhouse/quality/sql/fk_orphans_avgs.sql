SELECT * FROM fact_avgs f ANTI JOIN hier_prod h ON f.sku_id IS NOT DISTINCT FROM h.sku_id
