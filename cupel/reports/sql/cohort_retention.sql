WITH lines AS (
    SELECT *, date_trunc('month', min(sls_order_dt) OVER (PARTITION BY sls_cust_id))::DATE AS cohort_month
    FROM dated_sales_of_known_customers
),
sizes AS (SELECT cohort_month, count(DISTINCT sls_cust_id) AS cohort_size FROM lines GROUP BY ALL)
SELECT
    cohort_month, date_diff('month', cohort_month, sls_order_dt)::INTEGER AS months_since, cohort_size,
    count(DISTINCT sls_cust_id) AS active_customers, active_customers / cohort_size AS retention,
    coalesce(sum(sls_sales), 0)::BIGINT AS sales_amount
FROM lines JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
