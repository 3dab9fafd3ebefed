SELECT DISTINCT
    raw.sls_sales AS old_sls_sales, sls_quantity, raw.sls_price AS old_sls_price,
    amount AS sls_sales, unit_price AS sls_price
FROM faulty_raw_amounts AS raw
ORDER BY amount NULLS FIRST, sls_quantity NULLS FIRST, unit_price NULLS FIRST
