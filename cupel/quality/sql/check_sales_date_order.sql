WITH lines AS (
    SELECT 'bronze' AS layer, sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt
    FROM crm_sales_details
    UNION ALL
    SELECT 'silver', sls_ord_num, sls_prd_key, sls_cust_id, strftime(COLUMNS('^sls_.*_dt$'), '%Y%m%d')::INTEGER
    FROM silver_crm_sales_details
)
SELECT * FROM lines WHERE least(sls_ship_dt, sls_due_dt) < sls_order_dt
