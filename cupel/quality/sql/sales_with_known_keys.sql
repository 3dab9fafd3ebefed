-- The clean sales lines, with whether a current product and a clean customer exist for each.
SELECT
    *,
    EXISTS (
        SELECT 1 FROM silver_crm_prd_info
        WHERE prd_end_dt IS NULL AND upper(rtrim(prd_key, ' ')) = upper(rtrim(sls_prd_key, ' '))
    ) AS known_product,
    EXISTS (SELECT 1 FROM silver_crm_cust_info WHERE cst_id = sls_cust_id) AS known_customer
FROM silver_crm_sales_details
