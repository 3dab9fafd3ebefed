SELECT
    customer_key, customer_id, country,
    count(DISTINCT order_number) AS orders, count(DISTINCT product_key) AS products,
    coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount, coalesce(sum(quantity), 0)::BIGINT AS quantity,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    coalesce(sum(fact.sales_amount), 0) / nullif(orders, 0) AS average_order_value
FROM gold_dim_customers LEFT JOIN gold_fact_sales AS fact USING (customer_key)
GROUP BY customer_key, customer_id, country
