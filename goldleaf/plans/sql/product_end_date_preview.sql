SELECT prd_id, prd_key, prd_nm, prd_start_dt, prd_end_dt,
       CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) - INTERVAL 1 DAY AS DATE) AS prd_end_dt_derived
FROM crm_prd_info WHERE prd_key IN ({keys})
