WITH combinations (old_sls_sales, sls_quantity, old_sls_price) AS (
    SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_crm_sales_details
)
SELECT
    *,
    if(old_sls_sales > 0 AND old_sls_price * sls_quantity IS NULL, old_sls_sales, abs(old_sls_price) * sls_quantity)
        AS sls_sales,
    if(old_sls_price > 0, old_sls_price, old_sls_sales // nullif(sls_quantity, 0)) AS sls_price
FROM combinations
