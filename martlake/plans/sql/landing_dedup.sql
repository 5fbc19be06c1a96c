-- rows in, distinct whole rows out, rows dropped per raw table
SELECT table_name, rows_in, rows_out, rows_in - rows_out AS dropped FROM (
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM customers)) AS rows_out
UNION ALL
SELECT 'geolocation' AS table_name, (SELECT count(*) FROM geolocation) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM geolocation)) AS rows_out
UNION ALL
SELECT 'order_items' AS table_name, (SELECT count(*) FROM order_items) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_items)) AS rows_out
UNION ALL
SELECT 'order_payments' AS table_name, (SELECT count(*) FROM order_payments) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_payments)) AS rows_out
UNION ALL
SELECT 'order_reviews' AS table_name, (SELECT count(*) FROM order_reviews) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM order_reviews)) AS rows_out
UNION ALL
SELECT 'shop_orders' AS table_name, (SELECT count(*) FROM shop_orders) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_orders)) AS rows_out
UNION ALL
SELECT 'category_translation' AS table_name, (SELECT count(*) FROM category_translation) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM category_translation)) AS rows_out
UNION ALL
SELECT 'products' AS table_name, (SELECT count(*) FROM products) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM products)) AS rows_out
UNION ALL
SELECT 'sellers' AS table_name, (SELECT count(*) FROM sellers) AS rows_in,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM sellers)) AS rows_out)
