SELECT
    * EXCLUDE (dwh_create_date, known_product, known_customer),
    concat_ws(
        ',',
        if(sls_order_dt IS NULL, 'no_order_date', NULL),
        if(least(sls_ship_dt, sls_due_dt) < sls_order_dt, 'date_order', NULL),
        if(sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_price * sls_quantity,
            NULL, 'amounts'),
        if(known_product, NULL, 'unknown_product'),
        if(known_customer, NULL, 'unknown_customer')
    ) AS reasons
FROM sales_with_known_keys
WHERE reasons <> ''
