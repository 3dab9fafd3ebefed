WITH expected (layer, table_name, check_name) AS (
    SELECT layer, table_name, unnest(checks) FROM (
        VALUES
            ('bronze', 'crm_cust_info', ['primary_key', 'firstname_spaces', 'lastname_spaces']),
            ('bronze', 'crm_prd_info', ['primary_key', 'name_spaces', 'cost', 'date_order']),
            ('bronze', 'crm_sales_details',
                ['order_dt', 'ship_dt', 'due_dt', 'order_dt_not_positive', 'date_order', 'consistency']),
            ('bronze', 'erp_cust_az12', ['birthdate']),
            ('bronze', 'erp_loc_a101', ['orphans']),
            ('bronze', 'erp_px_cat_g1v2', ['spaces']),
            ('silver', 'crm_cust_info', ['primary_key', 'firstname_spaces', 'lastname_spaces']),
            ('silver', 'crm_sales_details', ['date_order']),
            ('silver', 'erp_cust_az12', ['birthdate'])
    ) AS listed (layer, table_name, checks)
),
findings (layer, table_name, check_name) AS (
    SELECT layer, table_name, 'primary_key' FROM check_primary_keys
    UNION ALL SELECT layer, table_name, replace(column_name, 'prd_nm', 'prd_name')[5:] || '_spaces'
        FROM check_whitespace WHERE table_name <> 'erp_px_cat_g1v2'
    UNION ALL SELECT 'bronze', 'erp_px_cat_g1v2', 'spaces' FROM erp_px_cat_g1v2
        WHERE list_bool_or([regexp_matches(label, '^ +[^ ]') FOR label IN [cat, subcat, maintenance]])
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'cost' FROM check_product_cost
    UNION ALL SELECT 'bronze', 'crm_prd_info', 'date_order' FROM check_product_date_order
    UNION ALL SELECT 'bronze', 'crm_sales_details', column_name[5:] FROM check_sales_int_dates
    UNION ALL SELECT 'bronze', 'crm_sales_details', 'order_dt_not_positive'
        FROM check_sales_int_dates WHERE not_positive AND column_name = 'sls_order_dt'
    UNION ALL SELECT layer, 'crm_sales_details', 'date_order' FROM check_sales_date_order
    UNION ALL SELECT 'bronze', 'crm_sales_details', 'consistency' FROM faulty_raw_amounts
    UNION ALL SELECT layer, 'erp_cust_az12', 'birthdate' FROM check_birthdate_range JOIN erp_cust_az12 USING (bdate)
    UNION ALL SELECT 'bronze', 'erp_loc_a101', 'orphans' FROM check_orphan_locations
)
SELECT layer, table_name, check_name, count(findings.check_name) AS violations
FROM expected LEFT JOIN findings USING (layer, table_name, check_name)
GROUP BY ALL
