-- Each raw sales line with its clean dates and amounts beside the raw ones.
SELECT
    *,
    if(sls_order_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_order_dt::TEXT, '%Y%m%d')::DATE, NULL) AS ordered,
    if(sls_ship_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_ship_dt::TEXT, '%Y%m%d')::DATE, NULL) AS shipped,
    if(sls_due_dt BETWEEN 1e7 AND 1e8 - 1, try_strptime(sls_due_dt::TEXT, '%Y%m%d')::DATE, NULL) AS due,
    abs(sls_price::BIGINT) * sls_quantity AS computed,
    if(sls_sales > 0 AND computed IS NULL, sls_sales, computed) AS amount,
    if(sls_price > 0, sls_price, sls_sales::BIGINT // nullif(sls_quantity, 0)) AS unit_price
FROM crm_sales_details
