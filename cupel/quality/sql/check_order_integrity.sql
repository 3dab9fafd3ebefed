SELECT
    sls_ord_num, count(*) AS line_count, count(*) - count(DISTINCT line) AS exact_repeats,
    count(sls_prd_key) - count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS product_repeats,
    count(DISTINCT sls_cust_id) AS customers, count(DISTINCT sls_order_dt) AS order_dates
FROM crm_sales_details AS line
WHERE sls_ord_num IS NOT NULL
GROUP BY sls_ord_num
HAVING exact_repeats > 0 OR product_repeats > 0 OR customers > 1 OR order_dates > 1
