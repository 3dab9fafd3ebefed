SELECT * FROM silver_crm_sales_details ANTI JOIN crm_sales_delta USING (sls_ord_num)
UNION ALL
SELECT * REPLACE (TIMESTAMP '2025-01-02' AS dwh_create_date)
FROM (
    WITH crm_sales_details AS (SELECT * FROM crm_sales_delta WHERE sls_ord_num IS NOT NULL)
    SELECT * FROM (${silver_crm_sales_details})
)
