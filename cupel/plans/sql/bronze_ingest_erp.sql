SELECT delivery_date, extract_name, fields[1] AS cid, try_cast(fields[2] AS DATE) AS bdate, fields[3] AS gen
FROM validated_lines WHERE extract_name = 'cust_az12' AND reason IS NULL
UNION ALL BY NAME
SELECT delivery_date, extract_name, fields[1] AS cid, fields[2] AS cntry
FROM validated_lines WHERE extract_name = 'loc_a101' AND reason IS NULL
UNION ALL BY NAME
SELECT delivery_date, extract_name, fields[1] AS id, fields[2] AS cat, fields[3] AS subcat, fields[4] AS maintenance
FROM validated_lines WHERE extract_name = 'px_cat_g1v2' AND reason IS NULL
