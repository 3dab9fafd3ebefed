WITH texts (layer, table_name, column_name, value) AS (
    SELECT 'bronze', 'crm_cust_info', 'cst_firstname', cst_firstname FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_cust_info', 'cst_lastname', cst_lastname FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'prd_nm', prd_nm FROM crm_prd_info
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'maintenance', maintenance FROM erp_px_cat_g1v2
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_firstname', cst_firstname FROM silver_crm_cust_info
    UNION ALL SELECT 'silver', 'crm_cust_info', 'cst_lastname', cst_lastname FROM silver_crm_cust_info
)
SELECT * FROM texts WHERE regexp_matches(value, '^ +[^ ]')
