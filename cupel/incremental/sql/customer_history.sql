WITH daily AS (
    SELECT *, row(cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr) AS state
    FROM standardized_customer_records
    WHERE cst_create_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY cst_id, cst_create_date ORDER BY raw) = 1
),
changes AS (
    SELECT * FROM daily QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY cst_id ORDER BY cst_create_date)
)
SELECT
    cst_id, (row_number() OVER in_time)::INTEGER AS version,
    cst_key, cst_firstname, cst_lastname, cst_marital_status, cst_gndr,
    cst_create_date AS valid_from, lead(cst_create_date) OVER in_time - 1 AS valid_to
FROM changes
WINDOW in_time AS (PARTITION BY cst_id ORDER BY cst_create_date)
