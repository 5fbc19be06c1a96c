SELECT * FROM c_payments
