SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt AS raw_order_dt FROM crm_sales_details
WHERE sls_order_dt IS NULL OR sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8
