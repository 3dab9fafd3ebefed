SELECT cid, cntry FROM silver_erp_loc_a101
WHERE upper(rtrim(cid, ' ')) NOT IN (SELECT upper(rtrim(cst_key, ' ')) FROM silver_crm_cust_info)
