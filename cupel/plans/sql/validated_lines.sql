-- Every data line of the six extracts, with its fields (empty ones as null) and the reason why it is bad, if any.
WITH layouts (extract_name, types) AS (
    VALUES
        ('cust_info', ['long', 'text', 'text', 'text', 'text', 'text', 'day']),
        ('prd_info', ['long', 'text', 'text', 'int', 'text', 'time', 'time']),
        ('sales_details', ['text', 'text', 'long', 'int', 'int', 'int', 'int', 'int', 'int']),
        ('cust_az12', ['text', 'day', 'text']),
        ('loc_a101', ['text', 'text']),
        ('px_cat_g1v2', ['text', 'text', 'text', 'text'])
),
split AS (
    SELECT *, [nullif(field, '') FOR field IN string_split(line_text, ',')] AS fields
    FROM extract_lines JOIN layouts USING (extract_name)
    WHERE line_no <> 1 AND trim(line_text, ' ') <> ''
)
SELECT
    delivery_date, extract_name, file_no, line_text, fields,
    CASE
        WHEN len(fields) <> len(types) THEN 'field_count'
        WHEN list_bool_or([
            fields[i] IS NOT NULL AND NOT CASE types[i]
                WHEN 'long' THEN regexp_full_match(fields[i], '[+-]?[0-9]+')
                    AND try_cast(fields[i] AS BIGINT) IS NOT NULL
                WHEN 'int' THEN regexp_full_match(fields[i], '[+-]?[0-9]+')
                    AND try_cast(fields[i] AS INTEGER) IS NOT NULL
                WHEN 'day' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d')
                    AND coalesce(year(try_cast(fields[i] AS DATE)) > 0, false)
                WHEN 'time' THEN regexp_full_match(fields[i], '\d{4}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                    AND coalesce(year(try_cast(fields[i] AS TIMESTAMP)) > 0, false)
                ELSE true
            END
            FOR i IN range(1, len(types) + 1)
        ]) THEN 'bad_value'
        WHEN list_bool_or([types[i] = 'text' AND length(fields[i]) > 50 FOR i IN range(1, len(types) + 1)])
            THEN 'too_long'
    END AS reason
FROM split
