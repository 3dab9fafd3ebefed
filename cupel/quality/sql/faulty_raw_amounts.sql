-- The raw lines whose amount, quantity and price are not all positive and in agreement.
SELECT * FROM sales_before_and_after
WHERE (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_price::BIGINT * sls_quantity)
    IS NOT TRUE
