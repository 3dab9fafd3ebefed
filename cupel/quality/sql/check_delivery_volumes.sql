WITH counts AS (
    SELECT delivery_date, extract_name, count(line_text) - count(reason) AS good_lines, count(reason) AS bad_lines
    FROM (SELECT DISTINCT delivery_date FROM extract_lines) JOIN load_steps ON true
    LEFT JOIN validated_lines USING (delivery_date, extract_name)
    GROUP BY ALL
),
compared AS (
    SELECT *, lag(good_lines) OVER (PARTITION BY extract_name ORDER BY delivery_date) AS previous_good_lines FROM counts
)
SELECT
    *,
    (good_lines - previous_good_lines) / nullif(previous_good_lines, 0) AS growth,
    good_lines = 0 OR (5 * abs(good_lines - previous_good_lines) > previous_good_lines) IS TRUE AS suspicious
FROM compared
