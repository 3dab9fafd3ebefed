-- What the nightly loads wrote to each table in all, and what it holds after the last one that succeeded.
SELECT
    layer, table_name, coalesce(sum(rows_written), 0)::BIGINT AS rows_loaded,
    coalesce(arg_max(rows_written, delivery_date) FILTER (status = 'loaded'), 0) AS row_count,
    row_count AS rows_on_disk
FROM load_steps JOIN (VALUES ('bronze'), ('silver')) AS layers (layer) ON true
LEFT JOIN audited_outcomes USING (layer, table_name)
GROUP BY layer, table_name
