-- The rows of each part of the star, and those that found no partner in a lookup.
SELECT 'dim_customers' AS view_name, count(*) AS row_count, count(*) FILTER (country IS NULL) AS incomplete_rows
FROM gold_dim_customers
UNION ALL
SELECT 'dim_products', count(*), count(*) FILTER (category IS NULL) FROM gold_dim_products
UNION ALL
SELECT 'fact_sales', count(*), count(*) FILTER (product_key IS NULL OR customer_key IS NULL) FROM gold_fact_sales
