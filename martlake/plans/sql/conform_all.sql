SELECT 'customers' AS table_name, (SELECT count(*) FROM c_customers) AS conformed_rows,
       (SELECT count(*) FROM customers) - (SELECT count(*) FROM c_customers) AS rejected_rows
UNION ALL SELECT 'geolocation', (SELECT count(*) FROM c_geolocation),
       (SELECT count(*) FROM geolocation) - (SELECT count(*) FROM c_geolocation)
UNION ALL SELECT 'order_items', (SELECT count(*) FROM c_items),
       (SELECT count(*) FROM order_items) - (SELECT count(*) FROM c_items)
UNION ALL SELECT 'order_payments', (SELECT count(*) FROM c_payments),
       (SELECT count(*) FROM order_payments) - (SELECT count(*) FROM c_payments)
UNION ALL SELECT 'order_reviews', (SELECT count(*) FROM c_reviews),
       (SELECT count(*) FROM order_reviews) - (SELECT count(*) FROM c_reviews)
UNION ALL SELECT 'orders', (SELECT count(*) FROM c_orders),
       (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM c_orders)
UNION ALL SELECT 'category_translation', (SELECT count(*) FROM c_translation),
       (SELECT count(*) FROM category_translation) - (SELECT count(*) FROM c_translation)
UNION ALL SELECT 'products', (SELECT count(*) FROM c_products),
       (SELECT count(*) FROM products) - (SELECT count(*) FROM c_products)
UNION ALL SELECT 'sellers', (SELECT count(*) FROM c_sellers),
       (SELECT count(*) FROM sellers) - (SELECT count(*) FROM c_sellers)
