-- Only the texts that cleaning can leave longer than 50 characters are worked out. Codes always become short labels.
WITH offered AS (
    SELECT *, CASE extract_name
        WHEN 'cust_info' THEN [fields[2], trim(fields[3], ' '), trim(fields[4], ' ')]
        WHEN 'prd_info' THEN [substr(fields[2], 7), fields[3]]
        WHEN 'sales_details' THEN fields[1:2]
        WHEN 'cust_az12' THEN [if(upper(fields[1]) LIKE 'NAS%', substr(fields[1], 4), fields[1])]
        WHEN 'loc_a101' THEN [replace(fields[1], '-', ''), trim(fields[2], ' ')]
        ELSE fields
    END AS texts, try_cast(fields[1] AS BIGINT) AS customer_id
    FROM validated_lines
    WHERE coalesce(reason, 'too_long') = 'too_long'
    QUALIFY extract_name <> 'cust_info' OR customer_id IS NOT NULL AND 1 = row_number() OVER (
        PARTITION BY delivery_date, extract_name, customer_id
        ORDER BY fields[7] DESC NULLS LAST, fields[2] NULLS FIRST, fields[3] NULLS FIRST, fields[4] NULLS FIRST
    )
)
SELECT
    delivery_date, table_name, count(texts) AS offered_rows,
    count(*) FILTER (list_max([length(text) FOR text IN texts]) > 50) AS too_long_rows,
    too_long_rows > 0 AS refused, offered_rows - too_long_rows AS stamped_rows
FROM (SELECT DISTINCT delivery_date FROM extract_lines) JOIN load_steps ON true
LEFT JOIN offered USING (delivery_date, extract_name)
GROUP BY delivery_date, table_name
