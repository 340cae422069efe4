SELECT customer_id, * EXCLUDE (customer_id) FROM sales ANTI JOIN prior_customers USING (customer_id)
