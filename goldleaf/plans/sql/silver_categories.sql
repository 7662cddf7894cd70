-- Typed category table with a boolean maintenance flag.
SELECT id, cat, subcat,
       CASE lower(maintenance) WHEN 'yes' THEN true WHEN 'no' THEN false END AS maintenance
FROM erp_px_cat_g1v2
