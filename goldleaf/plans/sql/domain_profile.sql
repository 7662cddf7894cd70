SELECT DISTINCT 'crm_cust_info' AS table_name, 'cst_gndr' AS column_name, cst_gndr AS value FROM crm_cust_info
UNION ALL SELECT DISTINCT 'crm_cust_info', 'cst_marital_status', cst_marital_status FROM crm_cust_info
UNION ALL SELECT DISTINCT 'crm_prd_info', 'prd_line', prd_line FROM crm_prd_info
UNION ALL SELECT DISTINCT 'erp_cust_az12', 'gen', gen FROM erp_cust_az12
UNION ALL SELECT DISTINCT 'erp_px_cat_g1v2', 'cat', cat FROM erp_px_cat_g1v2
UNION ALL SELECT DISTINCT 'erp_px_cat_g1v2', 'subcat', subcat FROM erp_px_cat_g1v2
