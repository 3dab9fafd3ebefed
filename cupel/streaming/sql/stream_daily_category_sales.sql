SELECT
    sls_order_dt AS order_date, category, count(*) AS line_count,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount, coalesce(sum(sls_quantity), 0)::BIGINT AS quantity
FROM silver_crm_sales_details
LEFT JOIN gold_dim_products ON upper(rtrim(product_number, ' ')) = upper(rtrim(sls_prd_key, ' '))
GROUP BY ALL
