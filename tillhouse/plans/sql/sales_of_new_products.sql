SELECT product_id, * EXCLUDE (product_id) FROM sales ANTI JOIN prior_products USING (product_id)
