WITH RECURSIVE holders AS (
    SELECT DISTINCT cst_id, nullif(upper(rtrim(cst_key, ' ')), '') AS number FROM crm_cust_info WHERE cst_id IS NOT NULL
),
reached (cst_id, other) AS (
    SELECT cst_id, cst_id FROM holders
    UNION
    SELECT reached.cst_id, next.cst_id
    FROM reached JOIN holders AS here ON here.cst_id = other JOIN holders AS next ON next.number = here.number
)
SELECT cst_id, min(other) AS master_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY ALL
