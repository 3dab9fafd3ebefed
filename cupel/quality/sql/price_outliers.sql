SELECT
    sls_ord_num, sls_prd_key, sls_order_dt, sls_price,
    quantile_disc(sls_price, 0.5) OVER (PARTITION BY upper(rtrim(sls_prd_key, ' '))) AS median_price
FROM silver_crm_sales_details
WHERE sls_prd_key IS NOT NULL AND sls_price > 0
QUALIFY sls_price > 5 * median_price OR 5 * sls_price < median_price
