-- The rows and the nulls of every gold column.
WITH customers AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM gold_dim_customers),
products AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM gold_dim_products),
sales AS (SELECT count(*) AS row_count, count(*) - count(COLUMNS(*)) AS "\0" FROM gold_fact_sales),
all_views AS (
    SELECT 'dim_customers' AS view_name, * FROM customers
    UNION ALL BY NAME SELECT 'dim_products' AS view_name, * FROM products
    UNION ALL BY NAME SELECT 'fact_sales' AS view_name, * FROM sales
)
SELECT view_name, column_name, row_count, null_count
FROM (UNPIVOT all_views ON COLUMNS(* EXCLUDE (view_name, row_count)) INTO NAME column_name VALUE null_count)
