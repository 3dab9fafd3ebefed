WITH stored (step, cells) AS (
    SELECT 1, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_crm_cust_info
    UNION ALL SELECT 2, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_crm_prd_info
    UNION ALL SELECT 3, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_crm_sales_details
    UNION ALL SELECT 4, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_erp_cust_az12
    UNION ALL SELECT 5, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_erp_loc_a101
    UNION ALL SELECT 6, list_value(UNPACK(COLUMNS(*)::TEXT)) FROM silver_erp_px_cat_g1v2
),
raw (step, rows_read) AS (
    SELECT 1, count(*) FROM crm_cust_info
    UNION ALL SELECT 2, count(*) FROM crm_prd_info
    UNION ALL SELECT 3, count(*) FROM crm_sales_details
    UNION ALL SELECT 4, count(*) FROM erp_cust_az12
    UNION ALL SELECT 5, count(*) FROM erp_loc_a101
    UNION ALL SELECT 6, count(*) FROM erp_px_cat_g1v2
)
SELECT
    table_name, step, rows_read, count(cells) AS rows_written,
    coalesce(sum(len(cells) - list_count(cells)), 0)::BIGINT AS null_cells,
    coalesce(sum(len([cell FOR cell IN cells IF cell = 'n/a'])), 0)::BIGINT AS na_cells
FROM load_steps JOIN raw USING (step) LEFT JOIN stored USING (step)
GROUP BY ALL
