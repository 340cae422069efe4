SELECT * FROM first_customers
