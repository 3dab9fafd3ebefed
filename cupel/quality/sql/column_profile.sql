WITH cells AS (
    SELECT 'crm_cust_info' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_cust_info) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'crm_prd_info', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_prd_info) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'crm_sales_details', *
    FROM (SELECT COLUMNS(*)::TEXT FROM crm_sales_details) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'erp_cust_az12', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_cust_az12) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'erp_loc_a101', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_loc_a101) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
    UNION ALL SELECT 'erp_px_cat_g1v2', *
    FROM (SELECT COLUMNS(*)::TEXT FROM erp_px_cat_g1v2) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
-- Dates and times sort correctly as text, and numbers don't.
typed AS (
    SELECT
        *,
        regexp_matches(column_name, '_(id|cost|sales|quantity|price)$|^sls_.*_dt$') AS is_number,
        regexp_matches(column_name, 'date$|^prd_.*_dt$') AS is_time,
        if(is_number, value, NULL)::BIGINT AS number,
        if(is_time, value[:19], value) AS shown
    FROM cells
)
SELECT
    table_name, column_name, count(is_time) AS row_count, row_count - count(value) AS null_count,
    count(DISTINCT value) AS distinct_count,
    coalesce(min(number)::TEXT, min(shown)) AS min_value,
    coalesce(max(number)::TEXT, max(shown)) AS max_value,
    (max(length(value)) FILTER (NOT is_number AND NOT is_time))::INTEGER AS max_length
FROM information_schema.columns JOIN load_steps USING (table_name) LEFT JOIN typed USING (table_name, column_name)
GROUP BY table_name, column_name
