-- The tables of a layer in the order of loading, with the extract that fills each.
SELECT * FROM (
    VALUES
        (1, 'crm_cust_info', 'cust_info'), (2, 'crm_prd_info', 'prd_info'),
        (3, 'crm_sales_details', 'sales_details'), (4, 'erp_cust_az12', 'cust_az12'),
        (5, 'erp_loc_a101', 'loc_a101'), (6, 'erp_px_cat_g1v2', 'px_cat_g1v2')
) AS steps (step, table_name, extract_name)
