SELECT 'erp_cust_az12' AS source_table, cid, count(*) AS row_count
FROM (SELECT CASE WHEN cid LIKE 'NAS%' THEN substring(cid, 4) ELSE cid END AS cid FROM {demographics})
GROUP BY cid HAVING count(*) > 1
UNION ALL
SELECT 'erp_loc_a101' AS source_table, cid, count(*) AS row_count
FROM (SELECT replace(cid, '-', '') AS cid FROM {locations})
GROUP BY cid HAVING count(*) > 1
