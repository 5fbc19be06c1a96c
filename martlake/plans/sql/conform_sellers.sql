SELECT * FROM c_sellers
