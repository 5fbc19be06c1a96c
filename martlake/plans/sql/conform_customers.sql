SELECT * FROM c_customers
