SELECT prd_id, replace(substring(prd_key, 1, 5), '-', '_') AS cat_id, substring(prd_key, 7) AS prd_key,
       prd_nm, prd_cost, prd_line, prd_start_dt, prd_end_dt
FROM crm_prd_info
