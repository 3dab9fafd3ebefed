WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS orders FROM order_contents)
SELECT
    a.product AS product_a, b.product AS product_b, count(*) AS orders_both, a.orders AS orders_a, b.orders AS orders_b,
    orders_both * (SELECT count(DISTINCT order_number) FROM order_contents) / (orders_a * orders_b) AS lift
FROM counted AS a JOIN counted AS b ON a.order_number = b.order_number AND a.product < b.product
GROUP BY a.product, b.product, a.orders, b.orders
HAVING count(*) >= 3
