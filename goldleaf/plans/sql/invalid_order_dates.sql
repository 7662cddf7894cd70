SELECT nullif(sls_order_dt, 0) AS sls_order_dt FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8 OR sls_order_dt > 20500101 OR sls_order_dt < 19000101
