SELECT prd_id, prd_start_dt, prd_end_dt FROM {products} WHERE prd_end_dt < prd_start_dt
