-- Each key of each relationship, with its number of child rows and of parent rows.
WITH sides (relationship, is_child, key_value) AS (
    SELECT 'customer_demographics', true, cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'customer_demographics', false, cid FROM silver_erp_cust_az12
    UNION ALL SELECT 'customer_location', true, cst_key FROM silver_crm_cust_info
    UNION ALL SELECT 'customer_location', false, cid FROM silver_erp_loc_a101
    UNION ALL SELECT 'product_category', true, cat_id FROM silver_crm_prd_info WHERE prd_end_dt IS NULL
    UNION ALL SELECT 'product_category', false, id FROM silver_erp_px_cat_g1v2
    UNION ALL SELECT 'sales_product', true, sls_prd_key FROM silver_crm_sales_details
    UNION ALL SELECT 'sales_product', false, product_number FROM gold_dim_products
    UNION ALL SELECT 'sales_customer', true, sls_cust_id::TEXT FROM silver_crm_sales_details
    UNION ALL SELECT 'sales_customer', false, customer_id::TEXT FROM gold_dim_customers
)
SELECT
    relationship, upper(rtrim(sides.key_value, ' ')) AS key_value,
    count(*) FILTER (is_child) AS children, count(*) FILTER (NOT is_child) AS parents
FROM sides
GROUP BY 1, 2
