SELECT
    sls_ord_num, sls_prd_key, sls_cust_id, ordered AS sls_order_dt, shipped AS sls_ship_dt, due AS sls_due_dt,
    amount AS sls_sales, sls_quantity, unit_price AS sls_price, TIMESTAMP '2025-01-01' AS dwh_create_date
FROM sales_before_and_after
