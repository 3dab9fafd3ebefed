WITH validated AS (
    SELECT
        ordered AS order_date,
        least(sls_order_dt, sls_ship_dt, sls_due_dt) < 19000101
            OR greatest(sls_order_dt, sls_ship_dt, sls_due_dt) > 20500101 AS dates,
        least(sls_ship_dt, sls_due_dt) < sls_order_dt AS date_order,
        (sls_sales > 0 AND sls_quantity > 0 AND sls_price > 0 AND sls_sales = sls_price::BIGINT * sls_quantity)
            IS NOT TRUE AS amounts
    FROM sales_before_and_after
)
SELECT
    order_date, count(*) AS line_count, count(*) FILTER (dates) AS bad_dates,
    count(*) FILTER (date_order) AS bad_date_order, count(*) FILTER (amounts) AS bad_amounts,
    count(*) FILTER (dates OR date_order OR amounts) AS faulty_lines
FROM validated
GROUP BY ALL
