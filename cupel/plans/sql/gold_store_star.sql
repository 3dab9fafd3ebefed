SELECT 'stored_' || view_name AS table_name, row_count, incomplete_rows FROM star_completeness
