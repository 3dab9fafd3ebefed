WITH ids (layer, table_name, key_value) AS (
    SELECT 'bronze', 'crm_cust_info', cst_id FROM crm_cust_info
    UNION ALL SELECT 'bronze', 'crm_prd_info', prd_id FROM crm_prd_info
    UNION ALL SELECT 'silver', 'crm_cust_info', cst_id FROM silver_crm_cust_info
)
SELECT *, count(*) AS tot_count FROM ids GROUP BY ALL HAVING count(key_value) <> 1
