WITH nights AS (
    SELECT delivery_date AS later, lag(delivery_date) OVER (ORDER BY delivery_date) AS earlier
    FROM (SELECT DISTINCT delivery_date FROM extract_lines)
    QUALIFY earlier IS NOT NULL
)
SELECT
    later AS delivery_date, extract_name, line_text,
    count(*) FILTER (lines.delivery_date = earlier) AS copies_before,
    count(*) FILTER (lines.delivery_date = later) AS copies_after
FROM validated_lines AS lines JOIN nights ON lines.delivery_date BETWEEN earlier AND later
WHERE reason IS NULL
GROUP BY later, extract_name, line_text
HAVING copies_before <> copies_after
