SELECT
    count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS total_sales,
    coalesce(sum(quantity), 0)::BIGINT AS total_quantity, avg(price) AS average_price,
    min(order_date) AS first_order_date, max(order_date) AS last_order_date,
    count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS buying_customers,
    count(DISTINCT product_key) AS sold_products,
    (SELECT count(*) FROM gold_dim_customers) AS customers, (SELECT count(*) FROM gold_dim_products) AS products
FROM gold_fact_sales
