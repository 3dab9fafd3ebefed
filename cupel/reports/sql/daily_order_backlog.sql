WITH taken AS (SELECT * FROM gold_sales_wide WHERE order_date <= coalesce(shipping_date, order_date)),
days AS (SELECT range::DATE AS snapshot_date FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
open_rows AS (
    SELECT snapshot_date, category, order_date, order_number, due_date, sales_amount
    FROM taken JOIN days ON order_date <= snapshot_date AND snapshot_date < coalesce(shipping_date, DATE '2025-01-01')
    UNION ALL BY NAME
    SELECT * FROM days JOIN (SELECT DISTINCT category FROM taken) ON true
)
SELECT
    snapshot_date, category, count(order_date) AS open_lines, count(DISTINCT order_number) AS open_orders,
    count(*) FILTER (due_date < snapshot_date) AS overdue_lines, coalesce(sum(sales_amount), 0)::BIGINT AS open_amount
FROM open_rows
GROUP BY ALL
