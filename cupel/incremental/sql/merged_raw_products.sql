-- The raw product versions that are left or new after the batch.
SELECT * FROM crm_prd_info ANTI JOIN crm_prd_delta USING (prd_id)
UNION ALL
SELECT * FROM crm_prd_delta WHERE prd_id IS NOT NULL
