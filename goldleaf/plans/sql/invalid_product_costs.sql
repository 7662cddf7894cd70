SELECT prd_id, prd_cost FROM {products} WHERE prd_cost IS NULL OR prd_cost < 0
