SELECT * EXCLUDE (in_batch, raw), if(in_batch, TIMESTAMP '2025-01-02', TIMESTAMP '2025-01-01') AS dwh_create_date
FROM standardized_customer_records
QUALIFY row_number() OVER (PARTITION BY cst_id ORDER BY cst_create_date DESC NULLS LAST, in_batch DESC, raw) = 1
