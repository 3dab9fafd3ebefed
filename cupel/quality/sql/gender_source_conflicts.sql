SELECT
    cst_gndr AS crm_gender, gen AS erp_gender, coalesce(nullif(cst_gndr, 'n/a'), gen, 'n/a') AS resolved_gender,
    concat(cst_gndr, gen) IN ('FemaleMale', 'MaleFemale') AS conflict, count(DISTINCT cst_id) AS customers
FROM silver_crm_cust_info
LEFT JOIN silver_erp_cust_az12 ON upper(rtrim(cid, ' ')) = upper(rtrim(cst_key, ' '))
GROUP BY ALL
