SELECT
    coalesce(['negative', 'zero', 'positive'][sign(sls_sales) + 2], 'missing') AS sales_state,
    coalesce(['negative', 'zero', 'positive'][sign(sls_quantity) + 2], 'missing') AS quantity_state,
    coalesce(['negative', 'zero', 'positive'][sign(sls_price) + 2], 'missing') AS price_state,
    count(*) AS line_count,
    count(*) FILTER (amount IS DISTINCT FROM sls_sales) AS sales_changed,
    count(*) FILTER (unit_price IS DISTINCT FROM sls_price) AS price_changed,
    count(*) FILTER (
        (amount > 0 AND sls_quantity > 0 AND unit_price > 0 AND amount = unit_price * sls_quantity) IS NOT TRUE
    ) AS still_faulty,
    sum(coalesce(amount, 0) - coalesce(sls_sales, 0))::BIGINT AS sales_shift
FROM sales_before_and_after
GROUP BY ALL
