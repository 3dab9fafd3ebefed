-- The append keeps the loaded customers and demographics, and defines the sales anew.
WITH customers AS (
    SELECT * FROM silver_crm_cust_info
    UNION ALL
    SELECT * FROM (
        WITH crm_cust_info AS (SELECT * FROM main.crm_cust_info UNION ALL SELECT * FROM crm_cust_delta)
        SELECT * FROM (${silver_crm_cust_info})
    )
),
offending (table_name, check_name, record_key, value) AS (
    SELECT 'crm_cust_info', 'primary_key', cst_id::VARCHAR, NULL FROM customers
        QUALIFY count(*) OVER (PARTITION BY cst_id) > 1
    UNION ALL SELECT 'crm_cust_info', 'firstname_spaces', cst_id::VARCHAR, cst_firstname FROM customers
        WHERE regexp_matches(cst_firstname, '^ +[^ ]')
    UNION ALL SELECT 'crm_cust_info', 'lastname_spaces', cst_id::VARCHAR, cst_lastname FROM customers
        WHERE regexp_matches(cst_lastname, '^ +[^ ]')
    UNION ALL SELECT 'crm_sales_details', 'date_order', sls_ord_num,
        concat(sls_order_dt, ',', sls_ship_dt, ',', sls_due_dt)
        FROM silver_crm_sales_details WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
    UNION ALL SELECT 'erp_cust_az12', 'birthdate', cid, bdate::VARCHAR FROM silver_erp_cust_az12 JOIN range(2) ON true
        WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
)
SELECT *, count(*) AS tot_count FROM offending GROUP BY ALL
