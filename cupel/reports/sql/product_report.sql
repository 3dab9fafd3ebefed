WITH summary AS (
    SELECT
        product_key, product_number, category, count(DISTINCT customer_key) AS customers,
        coalesce(sum(fact.sales_amount), 0)::BIGINT AS sales_amount,
        coalesce(sum(fact.quantity), 0)::BIGINT AS quantity,
        coalesce(sum(fact.sales_amount - fact.quantity::BIGINT * cost), 0)::BIGINT AS margin
    FROM gold_dim_products LEFT JOIN gold_fact_sales AS fact USING (product_key)
    GROUP BY product_key, product_number, category
),
sellers AS (
    SELECT
        product_key, sum(sales_amount) OVER () AS everything,
        sum(sales_amount) OVER (ORDER BY sales_amount DESC, product_key) - sales_amount AS ahead
    FROM summary WHERE sales_amount > 0
)
SELECT
    summary.*,
    CASE WHEN 100 * ahead < 80 * everything THEN 'A' WHEN 100 * ahead < 95 * everything THEN 'B' ELSE 'C' END
        AS abc_class
FROM summary LEFT JOIN sellers USING (product_key)
