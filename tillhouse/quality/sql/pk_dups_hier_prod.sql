SELECT * FROM hier_prod QUALIFY count(*) OVER (PARTITION BY sku_id) > 1
