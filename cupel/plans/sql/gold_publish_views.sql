SELECT 1 AS stage, * FROM star_completeness
UNION ALL
SELECT 2, * FROM (
    WITH crm_cust_info AS (SELECT * FROM main.crm_cust_info UNION ALL SELECT * FROM crm_cust_delta),
        crm_prd_info AS (SELECT * FROM main.crm_prd_info UNION ALL SELECT * FROM crm_prd_delta),
        crm_sales_details AS (SELECT * FROM main.crm_sales_details UNION ALL SELECT * FROM crm_sales_delta)
    SELECT * FROM (${star_completeness})
)
