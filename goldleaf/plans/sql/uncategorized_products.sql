SELECT prd_id, prd_key, cat_id FROM (
    SELECT prd_id, prd_key, {cat_id} AS cat_id FROM {products}
) WHERE cat_id NOT IN (SELECT id FROM {categories})
