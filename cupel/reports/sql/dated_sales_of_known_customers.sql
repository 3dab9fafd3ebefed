SELECT * FROM silver_crm_sales_details
WHERE sls_order_dt IS NOT NULL AND sls_cust_id IN (SELECT cst_id FROM silver_crm_cust_info)
