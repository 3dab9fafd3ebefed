WITH loaded AS (
    SELECT
        date_trunc('month', ordered)::DATE AS order_month, count(*) AS bronze_lines,
        coalesce(sum(sls_sales), 0)::BIGINT AS bronze_sales, coalesce(sum(amount), 0)::BIGINT AS silver_sales
    FROM sales_before_and_after GROUP BY ALL
),
published AS (
    SELECT
        date_trunc('month', order_date)::DATE AS fact_month, count(*) AS gold_lines,
        coalesce(sum(sales_amount), 0)::BIGINT AS gold_sales
    FROM gold_fact_sales GROUP BY ALL
)
SELECT * EXCLUDE (fact_month), silver_sales - bronze_sales AS repair_effect, gold_sales - silver_sales AS fanout_effect
FROM loaded JOIN published ON order_month IS NOT DISTINCT FROM fact_month
