WITH sizes (stored_costs, stored_products, new_trans, new_costs, new_products, mart_rows) AS (
    SELECT (SELECT count(*) FROM fact_avgs), (SELECT count(*) FROM hier_prod),
        count(*), (SELECT count(*) FROM good_costs), (SELECT count(*) FROM good_products),
        count(DISTINCT (pos_site_id, sku_id, fscldt_id, price_substate_id, type))
    FROM good_trans
),
raw_tables (table_name, rows_before, rows_after) AS (
    SELECT 'fact_trans', 0, new_trans FROM sizes
    UNION ALL
    SELECT 'fact_avgs', stored_costs, coalesce(nullif(stored_costs, 0), new_costs) FROM sizes
    UNION ALL
    SELECT 'hier_prod', stored_products, coalesce(nullif(stored_products, 0), new_products)
    FROM sizes
),
outcomes (table_name, actions, row_count) AS (
    SELECT table_name, [if(n > 0, 'skipped', 'loaded') FOR n IN [rows_before, rows_after]],
        rows_after
    FROM raw_tables
    UNION ALL
    SELECT 'product_tbl', ['replaced', 'replaced'], rows_after
    FROM raw_tables WHERE table_name = 'hier_prod'
    UNION ALL
    SELECT 'mview_weekly_sales', ['built', 'kept'], mart_rows FROM sizes
)
SELECT unnest([1, 2]) AS run_no, table_name, unnest(actions) AS action, row_count FROM outcomes
