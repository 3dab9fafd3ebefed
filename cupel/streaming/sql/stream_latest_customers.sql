SELECT * EXCLUDE (in_batch, raw), count(*) OVER (PARTITION BY cst_id) AS records_seen
FROM standardized_customer_records
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, raw) = 1
