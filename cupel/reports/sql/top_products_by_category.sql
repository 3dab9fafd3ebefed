WITH sold AS (
    SELECT
        year(order_date)::INTEGER AS order_year, category, product_key, product_number, product_name,
        coalesce(sum(sales_amount), 0)::BIGINT AS sales_amount
    FROM gold_sales_wide WHERE order_date IS NOT NULL AND product_key IS NOT NULL GROUP BY ALL
)
SELECT
    order_year, category, (row_number() OVER (contest ORDER BY sales_amount DESC, product_key))::INTEGER AS position,
    product_key, product_number, product_name, sales_amount,
    if(sum(sales_amount) OVER contest > 0, sales_amount / sum(sales_amount) OVER contest, NULL) AS share
FROM sold
WINDOW contest AS (PARTITION BY order_year, category)
QUALIFY position <= 5
