SELECT
    sls_ord_num AS order_number, product_key, customer_key, sls_order_dt AS order_date, sls_ship_dt AS shipping_date,
    sls_due_dt AS due_date, sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price
FROM silver_crm_sales_details
LEFT JOIN gold_dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
LEFT JOIN gold_dim_customers ON customer_id = sls_cust_id
