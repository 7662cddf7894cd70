SELECT 'invalid_order_dates' AS check_name, count(*) AS violations FROM crm_sales_details
WHERE sls_order_dt <= 0 OR length(sls_order_dt::VARCHAR) <> 8 OR sls_order_dt > 20500101 OR sls_order_dt < 19000101
UNION ALL
SELECT 'misordered_sales_dates', count(*) FROM crm_sales_details
WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt
UNION ALL
SELECT 'inconsistent_sales_rows', count(*) FROM crm_sales_details
WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <> sls_quantity * sls_price
