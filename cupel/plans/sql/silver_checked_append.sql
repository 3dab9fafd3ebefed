-- Products and sales are defined anew. In the other tables every row, and so every customer id, is doubled.
WITH tables AS (SELECT table_name, rows_written, if(step IN (2, 3), 1, 2) AS copies FROM silver_load)
SELECT
    table_name, rows_written AS rows_before, rows_written AS rows_inserted, rows_written * copies AS rows_after,
    sum(if(layer = 'bronze', violations, 0))::BIGINT AS bronze_violations,
    sum(if(layer = 'silver', if(check_name = 'primary_key', rows_written, violations * copies), 0))::BIGINT
        AS silver_violations
FROM tables JOIN quality_report USING (table_name)
GROUP BY ALL
