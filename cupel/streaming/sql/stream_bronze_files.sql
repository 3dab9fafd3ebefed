SELECT
    delivery_date, extract_name, count(*) - count(reason) AS good_lines, count(reason) AS bad_lines,
    sum(if(reason IS NULL, len(fields) - list_count(fields), 0))::BIGINT AS null_fields
FROM validated_lines
GROUP BY ALL
