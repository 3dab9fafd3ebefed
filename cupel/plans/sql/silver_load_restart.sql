WITH added (step, more_rows) AS (
    SELECT 1, count(DISTINCT cst_id) FROM crm_cust_delta ANTI JOIN crm_cust_info USING (cst_id)
    UNION ALL SELECT 2, count(*) FROM crm_prd_delta
    UNION ALL SELECT 3, count(*) FROM crm_sales_delta
),
dates (digits) AS (
    SELECT unnest([sls_order_dt, sls_ship_dt, sls_due_dt])::TEXT
    FROM (SELECT * FROM crm_sales_details UNION ALL SELECT * FROM crm_sales_delta)
),
-- The strict run fails at the sales, step 3, or gets past the last step.
strict_run (stops_at) AS (
    SELECT if(count(*) > 0, 3, 7) FROM dates
    WHERE length(digits) = 8 AND (digits[1] = '-' OR try_strptime(digits, '%Y%m%d') IS NULL)
),
steps AS (
    SELECT table_name, sign(step - stops_at) AS side, rows_written, rows_written + coalesce(more_rows, 0) AS reloaded
    FROM silver_load LEFT JOIN added USING (step) JOIN strict_run ON true
)
SELECT
    1 AS run_no, table_name, ['loaded', 'failed', 'skipped'][side + 2] AS status,
    if(side < 0, reloaded, rows_written) AS rows_after
FROM steps
UNION ALL
SELECT 2, table_name, if(side < 0, 'done', 'loaded'), reloaded FROM steps
