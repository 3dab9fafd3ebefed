WITH delivery AS (
    SELECT delivery_date FROM bronze_load
    WHERE step = 6 AND status = 'loaded' AND delivery_date = (SELECT max(delivery_date) FROM extract_lines)
),
erp AS (SELECT * FROM bronze_ingest_erp NATURAL JOIN delivery),
crm_cust_info AS (SELECT * EXCLUDE (delivery_date) FROM bronze_ingest_customers NATURAL JOIN delivery),
crm_prd_info AS (SELECT * EXCLUDE (delivery_date) FROM bronze_ingest_products NATURAL JOIN delivery),
crm_sales_details AS (SELECT * EXCLUDE (delivery_date) FROM bronze_ingest_sales NATURAL JOIN delivery),
erp_cust_az12 AS (SELECT cid, bdate, gen FROM erp WHERE extract_name = 'cust_az12'),
erp_loc_a101 AS (SELECT cid, cntry FROM erp WHERE extract_name = 'loc_a101'),
erp_px_cat_g1v2 AS (SELECT id, cat, subcat, maintenance FROM erp WHERE extract_name = 'px_cat_g1v2')
SELECT * FROM (${gold_sales_wide})
