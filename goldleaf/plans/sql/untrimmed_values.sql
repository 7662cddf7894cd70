SELECT table_name, column_name, value FROM (
    SELECT 'crm_cust_info' AS table_name, 'cst_firstname' AS column_name, cst_firstname AS value FROM {customers}
    UNION ALL SELECT 'crm_cust_info', 'cst_lastname', cst_lastname FROM {customers}
    UNION ALL SELECT 'crm_cust_info', 'cst_gndr', cst_gndr FROM {customers}
    UNION ALL SELECT 'crm_prd_info', 'prd_nm', prd_nm FROM {products}
    UNION ALL SELECT 'crm_sales_details', 'sls_ord_num', sls_ord_num FROM {sales}
    UNION ALL SELECT 'erp_px_cat_g1v2', 'cat', cat FROM {categories}
    UNION ALL SELECT 'erp_px_cat_g1v2', 'subcat', subcat FROM {categories}
) WHERE value <> trim(value, {spaces})
