SELECT
    prd_id,
    replace(raw.prd_key[:5], '-', '_') AS cat_id,
    raw.prd_key[7:] AS prd_key,
    prd_nm,
    coalesce(prd_cost, 0) AS prd_cost,
    coalesce(MAP {'M': 'Mountain', 'R': 'Road', 'S': 'Other Sales', 'T': 'Touring'}[upper(trim(prd_line, ' '))], 'n/a')
        AS prd_line,
    prd_start_dt::DATE AS prd_start_dt,
    (lead(raw.prd_start_dt) OVER history)::DATE - 1 AS prd_end_dt,
    TIMESTAMP '2025-01-01' AS dwh_create_date
FROM crm_prd_info AS raw
WINDOW history AS (
    PARTITION BY upper(rtrim(raw.prd_key, ' '))
    ORDER BY raw.prd_start_dt NULLS FIRST, raw.prd_id NULLS FIRST, raw.prd_key NULLS FIRST, raw.prd_nm NULLS FIRST,
        raw.prd_cost NULLS FIRST, raw.prd_line NULLS FIRST, raw.prd_end_dt NULLS FIRST
)
