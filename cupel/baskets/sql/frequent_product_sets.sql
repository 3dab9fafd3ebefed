-- Each frequent set is listed with every order that holds it, and extended by the later products of those orders.
WITH RECURSIVE threshold (orders) AS (SELECT greatest(10, count(DISTINCT order_number) / 10000) FROM order_contents),
held (products, order_number) AS (
    SELECT [product], order_number FROM order_contents
    UNION ALL
    SELECT list_append(held.products, product) AS larger, order_number
    FROM held JOIN order_contents USING (order_number)
    WHERE product > held.products[-1]
    QUALIFY count(*) OVER (PARTITION BY larger) >= (SELECT orders FROM threshold)
)
SELECT products, len(products)::INTEGER AS set_size, count(*) AS orders FROM held WHERE len(products) > 1 GROUP BY ALL
