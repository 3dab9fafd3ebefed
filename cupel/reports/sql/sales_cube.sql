SELECT
    grouping(order_year, category, country)::INTEGER AS rolled_up, order_year, category, country,
    count(*) AS line_count, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
    coalesce(sum(quantity), 0)::BIGINT AS quantity, count(DISTINCT order_number) AS orders
FROM (SELECT *, year(order_date)::INTEGER AS order_year FROM gold_sales_wide)
GROUP BY CUBE (order_year, category, country)
HAVING count(*) > 0
