SELECT DISTINCT * FROM (
    SELECT 'bronze' AS layer, bdate FROM erp_cust_az12 UNION ALL SELECT 'silver', bdate FROM silver_erp_cust_az12
)
WHERE bdate NOT BETWEEN DATE '1924-01-01' AND DATE '2025-01-01'
