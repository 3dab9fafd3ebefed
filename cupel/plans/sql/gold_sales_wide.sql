SELECT
    fact.*, customer_id, country, marital_status, gender, birthdate,
    product_number, product_name, category, subcategory, product_line, cost
FROM gold_fact_sales AS fact
LEFT JOIN gold_dim_customers AS customer ON customer.customer_key = fact.customer_key
LEFT JOIN gold_dim_products AS product ON product.product_key = fact.product_key
