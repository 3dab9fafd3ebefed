WITH measures AS (
    SELECT
        sls_cust_id AS customer_id, (DATE '2025-01-01' - max(sls_order_dt))::INTEGER AS recency_days,
        count(DISTINCT sls_ord_num) AS orders, coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
    FROM dated_sales_of_known_customers WHERE sls_order_dt < DATE '2025-01-01' GROUP BY 1
)
SELECT
    *,
    (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS recency_score,
    (1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER ())::INTEGER AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY sales_amount) - 1) // count(*) OVER ())::INTEGER AS spend_score
FROM measures
