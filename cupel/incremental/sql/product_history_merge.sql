WITH merged AS (SELECT * FROM merged_raw_products), crm_prd_info AS (SELECT * FROM merged)
SELECT * EXCLUDE (dwh_create_date) FROM (${silver_crm_prd_info})
