WITH ids AS (
    SELECT cst_id AS customer_id, min(if(in_batch, 2, 1)) AS first_load FROM standardized_customer_records GROUP BY ALL
)
SELECT
    customer_id, row_number() OVER (ORDER BY first_load, customer_id) AS customer_key, first_load,
    row_number() OVER (ORDER BY customer_id) AS renumbered_key, customer_key <> renumbered_key AS shifted
FROM ids
