-- every distinct raw value that a conform cast turns NULL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, geolocation_lat AS raw_value, count(*) AS rows
FROM geolocation WHERE geolocation_lat IS NOT NULL AND TRY_CAST(geolocation_lat AS DOUBLE) IS NULL GROUP BY geolocation_lat
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, geolocation_lng AS raw_value, count(*) AS rows
FROM geolocation WHERE geolocation_lng IS NOT NULL AND TRY_CAST(geolocation_lng AS DOUBLE) IS NULL GROUP BY geolocation_lng
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, order_item_id AS raw_value, count(*) AS rows
FROM order_items WHERE order_item_id IS NOT NULL AND CASE WHEN regexp_full_match(order_item_id, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(order_item_id, '^\s*([+-]?)', 1) || '0' || regexp_extract(order_item_id, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY order_item_id
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, shipping_limit_date AS raw_value, count(*) AS rows
FROM order_items WHERE shipping_limit_date IS NOT NULL AND TRY_CAST(shipping_limit_date AS TIMESTAMP) IS NULL GROUP BY shipping_limit_date
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, price AS raw_value, count(*) AS rows
FROM order_items WHERE price IS NOT NULL AND TRY_CAST(price AS FLOAT) IS NULL GROUP BY price
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, freight_value AS raw_value, count(*) AS rows
FROM order_items WHERE freight_value IS NOT NULL AND TRY_CAST(freight_value AS FLOAT) IS NULL GROUP BY freight_value
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, payment_sequential AS raw_value, count(*) AS rows
FROM order_payments WHERE payment_sequential IS NOT NULL AND CASE WHEN regexp_full_match(payment_sequential, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?)', 1) || '0' || regexp_extract(payment_sequential, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY payment_sequential
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, payment_installments AS raw_value, count(*) AS rows
FROM order_payments WHERE payment_installments IS NOT NULL AND CASE WHEN regexp_full_match(payment_installments, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?)', 1) || '0' || regexp_extract(payment_installments, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY payment_installments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, payment_value AS raw_value, count(*) AS rows
FROM order_payments WHERE payment_value IS NOT NULL AND TRY_CAST(payment_value AS FLOAT) IS NULL GROUP BY payment_value
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, review_score AS raw_value, count(*) AS rows
FROM order_reviews WHERE review_score IS NOT NULL AND CASE WHEN regexp_full_match(review_score, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?)', 1) || '0' || regexp_extract(review_score, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY review_score
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, review_creation_date AS raw_value, count(*) AS rows
FROM order_reviews WHERE review_creation_date IS NOT NULL AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NULL GROUP BY review_creation_date
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, review_answer_timestamp AS raw_value, count(*) AS rows
FROM order_reviews WHERE review_answer_timestamp IS NOT NULL AND TRY_CAST(review_answer_timestamp AS TIMESTAMP) IS NULL GROUP BY review_answer_timestamp
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, order_purchase_timestamp AS raw_value, count(*) AS rows
FROM shop_orders WHERE order_purchase_timestamp IS NOT NULL AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NULL GROUP BY order_purchase_timestamp
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, order_approved_at AS raw_value, count(*) AS rows
FROM shop_orders WHERE order_approved_at IS NOT NULL AND TRY_CAST(order_approved_at AS TIMESTAMP) IS NULL GROUP BY order_approved_at
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, order_delivered_carrier_date AS raw_value, count(*) AS rows
FROM shop_orders WHERE order_delivered_carrier_date IS NOT NULL AND TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) IS NULL GROUP BY order_delivered_carrier_date
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, order_delivered_customer_date AS raw_value, count(*) AS rows
FROM shop_orders WHERE order_delivered_customer_date IS NOT NULL AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NULL GROUP BY order_delivered_customer_date
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, order_estimated_delivery_date AS raw_value, count(*) AS rows
FROM shop_orders WHERE order_estimated_delivery_date IS NOT NULL AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NULL GROUP BY order_estimated_delivery_date
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, product_name_lenght AS raw_value, count(*) AS rows
FROM products WHERE product_name_lenght IS NOT NULL AND CASE WHEN regexp_full_match(product_name_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_name_lenght, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_name_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY product_name_lenght
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, product_description_lenght AS raw_value, count(*) AS rows
FROM products WHERE product_description_lenght IS NOT NULL AND CASE WHEN regexp_full_match(product_description_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_description_lenght, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_description_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY product_description_lenght
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, product_photos_qty AS raw_value, count(*) AS rows
FROM products WHERE product_photos_qty IS NOT NULL AND CASE WHEN regexp_full_match(product_photos_qty, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_photos_qty, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_photos_qty, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL GROUP BY product_photos_qty
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, product_weight_g AS raw_value, count(*) AS rows
FROM products WHERE product_weight_g IS NOT NULL AND TRY_CAST(product_weight_g AS FLOAT) IS NULL GROUP BY product_weight_g
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, product_length_cm AS raw_value, count(*) AS rows
FROM products WHERE product_length_cm IS NOT NULL AND TRY_CAST(product_length_cm AS FLOAT) IS NULL GROUP BY product_length_cm
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, product_height_cm AS raw_value, count(*) AS rows
FROM products WHERE product_height_cm IS NOT NULL AND TRY_CAST(product_height_cm AS FLOAT) IS NULL GROUP BY product_height_cm
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, product_width_cm AS raw_value, count(*) AS rows
FROM products WHERE product_width_cm IS NOT NULL AND TRY_CAST(product_width_cm AS FLOAT) IS NULL GROUP BY product_width_cm
