WITH files AS (
    SELECT delivery_date, extract_name, file_no, count(line_text) - count(reason) AS good, count(reason) AS bad
    FROM (SELECT DISTINCT delivery_date, extract_name, file_no FROM extract_lines)
    LEFT JOIN validated_lines USING (delivery_date, extract_name, file_no)
    GROUP BY ALL
),
attempts AS (
    SELECT
        delivery_date, table_name, step,
        coalesce(sum(good), 0)::BIGINT AS good, coalesce(sum(bad), 0)::BIGINT AS bad,
        coalesce(max(files.bad) > 10, true) AS refused
    FROM (SELECT DISTINCT delivery_date FROM extract_lines) JOIN load_steps ON true
    LEFT JOIN files USING (delivery_date, extract_name)
    GROUP BY ALL
),
outcomes AS (
    SELECT *, CASE sign(step - min(step) FILTER (refused) OVER (PARTITION BY delivery_date))
        WHEN 0 THEN 'failed' WHEN 1 THEN 'skipped' ELSE 'loaded' END AS status
    FROM attempts
)
SELECT
    delivery_date, table_name, step, status,
    if(status = 'skipped', NULL, good) AS good_lines,
    if(status = 'skipped', NULL, bad) AS bad_lines,
    coalesce(
        last_value(if(status = 'loaded', good, NULL) IGNORE NULLS) OVER (PARTITION BY step ORDER BY delivery_date), 0
    ) AS rows_after
FROM outcomes
