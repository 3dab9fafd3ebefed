WITH crm_sales_details AS (SELECT DISTINCT * FROM main.crm_sales_details)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_crm_sales_details})
