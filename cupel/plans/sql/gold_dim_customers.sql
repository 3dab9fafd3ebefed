WITH combined AS (
    SELECT
        cst_id AS customer_id, cst_key AS customer_number, cst_firstname AS first_name, cst_lastname AS last_name,
        cntry AS country, cst_marital_status AS marital_status,
        coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS gender, bdate AS birthdate, cst_create_date AS create_date
    FROM silver_crm_cust_info
    LEFT JOIN silver_erp_cust_az12 AS person ON upper(rtrim(person.cid, ' ')) = upper(rtrim(cst_key, ' '))
    LEFT JOIN silver_erp_loc_a101 AS place ON upper(rtrim(place.cid, ' ')) = upper(rtrim(cst_key, ' '))
)
SELECT row_number() OVER (ORDER BY customer_id, country NULLS FIRST, gender, birthdate NULLS FIRST) AS customer_key, *
FROM combined
