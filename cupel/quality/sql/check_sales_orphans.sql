WITH unknown AS (
    SELECT 'product' AS dimension, upper(rtrim(sls_prd_key, ' ')) AS missing_key, sls_sales, sls_order_dt
    FROM sales_with_known_keys WHERE NOT known_product
    UNION ALL
    SELECT 'customer', sls_cust_id::TEXT, sls_sales, sls_order_dt FROM sales_with_known_keys WHERE NOT known_customer
)
SELECT
    dimension, missing_key, count(*) AS line_count, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount,
    min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM unknown
GROUP BY ALL
