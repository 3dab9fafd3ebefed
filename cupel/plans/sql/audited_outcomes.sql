-- The audit trail of the nightly loads, without the wording of errors.
WITH customers AS (
    SELECT delivery_date, count(DISTINCT cst_id) AS ids FROM bronze_ingest_customers GROUP BY ALL
),
steps AS (
    SELECT delivery_date, 'bronze' AS layer, table_name, status, if(status = 'loaded', good_lines, 0) AS rows_written
    FROM bronze_load WHERE status <> 'skipped'
    UNION ALL
    SELECT delivery_date, 'silver', table_name, status, if(step = 1, coalesce(ids, 0), good_lines)
    FROM bronze_load LEFT JOIN customers USING (delivery_date)
    QUALIFY bool_and(status = 'loaded') OVER (PARTITION BY delivery_date)
)
SELECT * FROM steps
UNION ALL
SELECT delivery_date, layer, '(all)', if(bool_or(status = 'failed'), 'failed', 'loaded'), sum(rows_written)::BIGINT
FROM steps GROUP BY delivery_date, layer
