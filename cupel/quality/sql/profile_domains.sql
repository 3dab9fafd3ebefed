WITH codes (layer, table_name, column_name, value) AS (
    SELECT 'bronze', 'crm_cust_info', 'cst_gndr', cst_gndr FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
    UNION ALL SELECT 'bronze', 'erp_loc_a101', 'cntry', cntry FROM erp_loc_a101
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_gndr', cst_gndr FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'erp_cust_az12', 'gen', gen FROM silver_erp_cust_az12
    UNION ALL SELECT 'silver', 'erp_loc_a101', 'cntry', cntry FROM silver_erp_loc_a101
)
SELECT *, count(*) AS row_count FROM codes GROUP BY ALL
