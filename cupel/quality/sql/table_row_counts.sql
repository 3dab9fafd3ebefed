SELECT 'bronze' AS layer, table_name, rows_read AS row_count FROM silver_load
UNION ALL
SELECT 'silver', table_name, rows_written FROM silver_load
UNION ALL
SELECT 'gold', view_name, row_count FROM star_completeness
