WITH months AS (
    SELECT
        date_trunc('month', order_date)::DATE AS order_month, coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount,
        count(DISTINCT order_number) AS orders, count(DISTINCT customer_key) AS customers
    FROM gold_fact_sales WHERE order_date IS NOT NULL GROUP BY 1
)
SELECT
    this.*,
    (sum(this.sales_amount) OVER (PARTITION BY year(this.order_month) ORDER BY this.order_month))::BIGINT
        AS year_to_date,
    earlier.sales_amount AS previous_year_sales,
    if(earlier.sales_amount > 0, (this.sales_amount - earlier.sales_amount) / earlier.sales_amount, NULL) AS growth
FROM months AS this LEFT JOIN months AS earlier ON earlier.order_month = this.order_month - INTERVAL 1 YEAR
