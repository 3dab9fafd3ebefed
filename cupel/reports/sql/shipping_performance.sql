SELECT
    date_trunc('month', order_date)::DATE AS order_month, country, count(*) AS line_count,
    count(*) - count(shipping_date) AS unshipped, count(*) FILTER (shipping_date > due_date) AS shipped_after_due,
    avg(days) AS mean_days,
    (list(days ORDER BY days) FILTER (days IS NOT NULL))[(50 * count(days) + 99) // 100] AS median_days,
    (list(days ORDER BY days) FILTER (days IS NOT NULL))[(95 * count(days) + 99) // 100] AS p95_days
FROM (SELECT *, if(shipping_date >= order_date, shipping_date - order_date, NULL)::INTEGER AS days FROM gold_sales_wide)
WHERE order_date IS NOT NULL
GROUP BY 1, 2
