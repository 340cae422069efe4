SELECT customer_id, customer_name, email, phone, address, city, zipcode, country, age, gender,
       segment, product_id, category, brand, product_name
FROM sales
