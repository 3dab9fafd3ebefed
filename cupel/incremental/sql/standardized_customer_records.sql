-- Every stored and every batch record with an id: its raw values as `raw`, and its cleaned ones.
SELECT
    cst_id, cst_key, trim(cst_firstname, ' ') AS cst_firstname, trim(cst_lastname, ' ') AS cst_lastname,
    coalesce(MAP {'S': 'Single', 'M': 'Married'}[upper(trim(cst_marital_status, ' '))], 'n/a') AS cst_marital_status,
    coalesce(MAP {'F': 'Female', 'M': 'Male'}[upper(trim(cst_gndr, ' '))], 'n/a') AS cst_gndr,
    cst_create_date, in_batch,
    -- The mark sorts a missing value before any text.
    [coalesce('+' || value, '') FOR value IN
        [cst_key, source.cst_firstname, source.cst_lastname, source.cst_marital_status, source.cst_gndr]] AS raw
FROM (SELECT *, false AS in_batch FROM crm_cust_info UNION ALL SELECT *, true FROM crm_cust_delta) AS source
WHERE cst_id IS NOT NULL
