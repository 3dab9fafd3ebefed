SELECT
    * EXCLUDE (place) REPLACE (
        trim(cst_firstname, ' ') AS cst_firstname,
        trim(cst_lastname, ' ') AS cst_lastname,
        coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a')
            AS cst_marital_status,
        coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr
    ),
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM customer_precedence
WHERE place = 1 AND cst_id IS NOT NULL
