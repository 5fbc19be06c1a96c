-- per raw table and column: nulls, blanks, distinct values, failed casts, longest value
SELECT 'customers' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_full_match(customer_id, '\s*')) AS blank_count,
       count(DISTINCT customer_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_id)) AS INTEGER) AS max_length
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_unique_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_unique_id IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_unique_id IS NOT NULL AND regexp_full_match(customer_unique_id, '\s*')) AS blank_count,
       count(DISTINCT customer_unique_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_unique_id)) AS INTEGER) AS max_length
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_zip_code_prefix' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_zip_code_prefix IS NOT NULL AND regexp_full_match(customer_zip_code_prefix, '\s*')) AS blank_count,
       count(DISTINCT customer_zip_code_prefix) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_zip_code_prefix)) AS INTEGER) AS max_length
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_city' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_city IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_city IS NOT NULL AND regexp_full_match(customer_city, '\s*')) AS blank_count,
       count(DISTINCT customer_city) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_city)) AS INTEGER) AS max_length
FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'customer_state' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_state IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_state IS NOT NULL AND regexp_full_match(customer_state, '\s*')) AS blank_count,
       count(DISTINCT customer_state) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_state)) AS INTEGER) AS max_length
FROM customers
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_zip_code_prefix' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL) AS null_count,
       count(*) FILTER (WHERE geolocation_zip_code_prefix IS NOT NULL AND regexp_full_match(geolocation_zip_code_prefix, '\s*')) AS blank_count,
       count(DISTINCT geolocation_zip_code_prefix) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(geolocation_zip_code_prefix)) AS INTEGER) AS max_length
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lat' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE geolocation_lat IS NULL) AS null_count,
       count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND regexp_full_match(geolocation_lat, '\s*')) AS blank_count,
       count(DISTINCT geolocation_lat) AS distinct_count,
       CAST(count(*) FILTER (WHERE geolocation_lat IS NOT NULL AND TRY_CAST(geolocation_lat AS DOUBLE) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(geolocation_lat)) AS INTEGER) AS max_length
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_lng' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE geolocation_lng IS NULL) AS null_count,
       count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND regexp_full_match(geolocation_lng, '\s*')) AS blank_count,
       count(DISTINCT geolocation_lng) AS distinct_count,
       CAST(count(*) FILTER (WHERE geolocation_lng IS NOT NULL AND TRY_CAST(geolocation_lng AS DOUBLE) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(geolocation_lng)) AS INTEGER) AS max_length
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_city' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE geolocation_city IS NULL) AS null_count,
       count(*) FILTER (WHERE geolocation_city IS NOT NULL AND regexp_full_match(geolocation_city, '\s*')) AS blank_count,
       count(DISTINCT geolocation_city) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(geolocation_city)) AS INTEGER) AS max_length
FROM geolocation
UNION ALL
SELECT 'geolocation' AS table_name, 'geolocation_state' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE geolocation_state IS NULL) AS null_count,
       count(*) FILTER (WHERE geolocation_state IS NOT NULL AND regexp_full_match(geolocation_state, '\s*')) AS blank_count,
       count(DISTINCT geolocation_state) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(geolocation_state)) AS INTEGER) AS max_length
FROM geolocation
UNION ALL
SELECT 'order_items' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blank_count,
       count(DISTINCT order_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(order_id)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'order_item_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_item_id IS NULL) AS null_count,
       count(*) FILTER (WHERE order_item_id IS NOT NULL AND regexp_full_match(order_item_id, '\s*')) AS blank_count,
       count(DISTINCT order_item_id) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_item_id IS NOT NULL AND CASE WHEN regexp_full_match(order_item_id, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(order_item_id, '^\s*([+-]?)', 1) || '0' || regexp_extract(order_item_id, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_item_id)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_count,
       count(*) FILTER (WHERE product_id IS NOT NULL AND regexp_full_match(product_id, '\s*')) AS blank_count,
       count(DISTINCT product_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(product_id)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seller_id IS NULL) AS null_count,
       count(*) FILTER (WHERE seller_id IS NOT NULL AND regexp_full_match(seller_id, '\s*')) AS blank_count,
       count(DISTINCT seller_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(seller_id)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'shipping_limit_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE shipping_limit_date IS NULL) AS null_count,
       count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND regexp_full_match(shipping_limit_date, '\s*')) AS blank_count,
       count(DISTINCT shipping_limit_date) AS distinct_count,
       CAST(count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND TRY_CAST(shipping_limit_date AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(shipping_limit_date)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'price' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL) AS null_count,
       count(*) FILTER (WHERE price IS NOT NULL AND regexp_full_match(price, '\s*')) AS blank_count,
       count(DISTINCT price) AS distinct_count,
       CAST(count(*) FILTER (WHERE price IS NOT NULL AND TRY_CAST(price AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(price)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_items' AS table_name, 'freight_value' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE freight_value IS NULL) AS null_count,
       count(*) FILTER (WHERE freight_value IS NOT NULL AND regexp_full_match(freight_value, '\s*')) AS blank_count,
       count(DISTINCT freight_value) AS distinct_count,
       CAST(count(*) FILTER (WHERE freight_value IS NOT NULL AND TRY_CAST(freight_value AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(freight_value)) AS INTEGER) AS max_length
FROM order_items
UNION ALL
SELECT 'order_payments' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blank_count,
       count(DISTINCT order_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(order_id)) AS INTEGER) AS max_length
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_sequential' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_sequential IS NULL) AS null_count,
       count(*) FILTER (WHERE payment_sequential IS NOT NULL AND regexp_full_match(payment_sequential, '\s*')) AS blank_count,
       count(DISTINCT payment_sequential) AS distinct_count,
       CAST(count(*) FILTER (WHERE payment_sequential IS NOT NULL AND CASE WHEN regexp_full_match(payment_sequential, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?)', 1) || '0' || regexp_extract(payment_sequential, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(payment_sequential)) AS INTEGER) AS max_length
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_type' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_type IS NULL) AS null_count,
       count(*) FILTER (WHERE payment_type IS NOT NULL AND regexp_full_match(payment_type, '\s*')) AS blank_count,
       count(DISTINCT payment_type) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(payment_type)) AS INTEGER) AS max_length
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_installments' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_installments IS NULL) AS null_count,
       count(*) FILTER (WHERE payment_installments IS NOT NULL AND regexp_full_match(payment_installments, '\s*')) AS blank_count,
       count(DISTINCT payment_installments) AS distinct_count,
       CAST(count(*) FILTER (WHERE payment_installments IS NOT NULL AND CASE WHEN regexp_full_match(payment_installments, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?)', 1) || '0' || regexp_extract(payment_installments, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(payment_installments)) AS INTEGER) AS max_length
FROM order_payments
UNION ALL
SELECT 'order_payments' AS table_name, 'payment_value' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE payment_value IS NULL) AS null_count,
       count(*) FILTER (WHERE payment_value IS NOT NULL AND regexp_full_match(payment_value, '\s*')) AS blank_count,
       count(DISTINCT payment_value) AS distinct_count,
       CAST(count(*) FILTER (WHERE payment_value IS NOT NULL AND TRY_CAST(payment_value AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(payment_value)) AS INTEGER) AS max_length
FROM order_payments
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_id IS NULL) AS null_count,
       count(*) FILTER (WHERE review_id IS NOT NULL AND regexp_full_match(review_id, '\s*')) AS blank_count,
       count(DISTINCT review_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(review_id)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blank_count,
       count(DISTINCT order_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(order_id)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_score' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_score IS NULL) AS null_count,
       count(*) FILTER (WHERE review_score IS NOT NULL AND regexp_full_match(review_score, '\s*')) AS blank_count,
       count(DISTINCT review_score) AS distinct_count,
       CAST(count(*) FILTER (WHERE review_score IS NOT NULL AND CASE WHEN regexp_full_match(review_score, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?)', 1) || '0' || regexp_extract(review_score, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(review_score)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_title' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_comment_title IS NULL) AS null_count,
       count(*) FILTER (WHERE review_comment_title IS NOT NULL AND regexp_full_match(review_comment_title, '\s*')) AS blank_count,
       count(DISTINCT review_comment_title) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(review_comment_title)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_comment_message' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_comment_message IS NULL) AS null_count,
       count(*) FILTER (WHERE review_comment_message IS NOT NULL AND regexp_full_match(review_comment_message, '\s*')) AS blank_count,
       count(DISTINCT review_comment_message) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(review_comment_message)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_creation_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_creation_date IS NULL) AS null_count,
       count(*) FILTER (WHERE review_creation_date IS NOT NULL AND regexp_full_match(review_creation_date, '\s*')) AS blank_count,
       count(DISTINCT review_creation_date) AS distinct_count,
       CAST(count(*) FILTER (WHERE review_creation_date IS NOT NULL AND TRY_CAST(review_creation_date AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(review_creation_date)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'order_reviews' AS table_name, 'review_answer_timestamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE review_answer_timestamp IS NULL) AS null_count,
       count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND regexp_full_match(review_answer_timestamp, '\s*')) AS blank_count,
       count(DISTINCT review_answer_timestamp) AS distinct_count,
       CAST(count(*) FILTER (WHERE review_answer_timestamp IS NOT NULL AND TRY_CAST(review_answer_timestamp AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(review_answer_timestamp)) AS INTEGER) AS max_length
FROM order_reviews
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       count(*) FILTER (WHERE order_id IS NOT NULL AND regexp_full_match(order_id, '\s*')) AS blank_count,
       count(DISTINCT order_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(order_id)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'customer_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE customer_id IS NULL) AS null_count,
       count(*) FILTER (WHERE customer_id IS NOT NULL AND regexp_full_match(customer_id, '\s*')) AS blank_count,
       count(DISTINCT customer_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(customer_id)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_status' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_status IS NULL) AS null_count,
       count(*) FILTER (WHERE order_status IS NOT NULL AND regexp_full_match(order_status, '\s*')) AS blank_count,
       count(DISTINCT order_status) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(order_status)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_purchase_timestamp' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_purchase_timestamp IS NULL) AS null_count,
       count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND regexp_full_match(order_purchase_timestamp, '\s*')) AS blank_count,
       count(DISTINCT order_purchase_timestamp) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_purchase_timestamp IS NOT NULL AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_purchase_timestamp)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_approved_at' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_approved_at IS NULL) AS null_count,
       count(*) FILTER (WHERE order_approved_at IS NOT NULL AND regexp_full_match(order_approved_at, '\s*')) AS blank_count,
       count(DISTINCT order_approved_at) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_approved_at IS NOT NULL AND TRY_CAST(order_approved_at AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_approved_at)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_carrier_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NULL) AS null_count,
       count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND regexp_full_match(order_delivered_carrier_date, '\s*')) AS blank_count,
       count(DISTINCT order_delivered_carrier_date) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_delivered_carrier_date IS NOT NULL AND TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_delivered_carrier_date)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_delivered_customer_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_delivered_customer_date IS NULL) AS null_count,
       count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND regexp_full_match(order_delivered_customer_date, '\s*')) AS blank_count,
       count(DISTINCT order_delivered_customer_date) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_delivered_customer_date IS NOT NULL AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_delivered_customer_date)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'shop_orders' AS table_name, 'order_estimated_delivery_date' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NULL) AS null_count,
       count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND regexp_full_match(order_estimated_delivery_date, '\s*')) AS blank_count,
       count(DISTINCT order_estimated_delivery_date) AS distinct_count,
       CAST(count(*) FILTER (WHERE order_estimated_delivery_date IS NOT NULL AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(order_estimated_delivery_date)) AS INTEGER) AS max_length
FROM shop_orders
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_category_name IS NULL) AS null_count,
       count(*) FILTER (WHERE product_category_name IS NOT NULL AND regexp_full_match(product_category_name, '\s*')) AS blank_count,
       count(DISTINCT product_category_name) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(product_category_name)) AS INTEGER) AS max_length
FROM category_translation
UNION ALL
SELECT 'category_translation' AS table_name, 'product_category_name_english' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_category_name_english IS NULL) AS null_count,
       count(*) FILTER (WHERE product_category_name_english IS NOT NULL AND regexp_full_match(product_category_name_english, '\s*')) AS blank_count,
       count(DISTINCT product_category_name_english) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(product_category_name_english)) AS INTEGER) AS max_length
FROM category_translation
UNION ALL
SELECT 'products' AS table_name, 'product_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_id IS NULL) AS null_count,
       count(*) FILTER (WHERE product_id IS NOT NULL AND regexp_full_match(product_id, '\s*')) AS blank_count,
       count(DISTINCT product_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(product_id)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_category_name' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_category_name IS NULL) AS null_count,
       count(*) FILTER (WHERE product_category_name IS NOT NULL AND regexp_full_match(product_category_name, '\s*')) AS blank_count,
       count(DISTINCT product_category_name) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(product_category_name)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_name_lenght' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_name_lenght IS NULL) AS null_count,
       count(*) FILTER (WHERE product_name_lenght IS NOT NULL AND regexp_full_match(product_name_lenght, '\s*')) AS blank_count,
       count(DISTINCT product_name_lenght) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_name_lenght IS NOT NULL AND CASE WHEN regexp_full_match(product_name_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_name_lenght, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_name_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_name_lenght)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_description_lenght' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_description_lenght IS NULL) AS null_count,
       count(*) FILTER (WHERE product_description_lenght IS NOT NULL AND regexp_full_match(product_description_lenght, '\s*')) AS blank_count,
       count(DISTINCT product_description_lenght) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_description_lenght IS NOT NULL AND CASE WHEN regexp_full_match(product_description_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_description_lenght, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_description_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_description_lenght)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_photos_qty' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_photos_qty IS NULL) AS null_count,
       count(*) FILTER (WHERE product_photos_qty IS NOT NULL AND regexp_full_match(product_photos_qty, '\s*')) AS blank_count,
       count(DISTINCT product_photos_qty) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_photos_qty IS NOT NULL AND CASE WHEN regexp_full_match(product_photos_qty, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*') THEN TRY_CAST(regexp_extract(product_photos_qty, '^\s*([+-]?)', 1) || '0' || regexp_extract(product_photos_qty, '^\s*[+-]?(\d*)', 1) AS INTEGER) END IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_photos_qty)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_weight_g' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_weight_g IS NULL) AS null_count,
       count(*) FILTER (WHERE product_weight_g IS NOT NULL AND regexp_full_match(product_weight_g, '\s*')) AS blank_count,
       count(DISTINCT product_weight_g) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_weight_g IS NOT NULL AND TRY_CAST(product_weight_g AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_weight_g)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_length_cm' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_length_cm IS NULL) AS null_count,
       count(*) FILTER (WHERE product_length_cm IS NOT NULL AND regexp_full_match(product_length_cm, '\s*')) AS blank_count,
       count(DISTINCT product_length_cm) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_length_cm IS NOT NULL AND TRY_CAST(product_length_cm AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_length_cm)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_height_cm' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_height_cm IS NULL) AS null_count,
       count(*) FILTER (WHERE product_height_cm IS NOT NULL AND regexp_full_match(product_height_cm, '\s*')) AS blank_count,
       count(DISTINCT product_height_cm) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_height_cm IS NOT NULL AND TRY_CAST(product_height_cm AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_height_cm)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'products' AS table_name, 'product_width_cm' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE product_width_cm IS NULL) AS null_count,
       count(*) FILTER (WHERE product_width_cm IS NOT NULL AND regexp_full_match(product_width_cm, '\s*')) AS blank_count,
       count(DISTINCT product_width_cm) AS distinct_count,
       CAST(count(*) FILTER (WHERE product_width_cm IS NOT NULL AND TRY_CAST(product_width_cm AS FLOAT) IS NULL) AS BIGINT) AS cast_failures,
       CAST(max(length(product_width_cm)) AS INTEGER) AS max_length
FROM products
UNION ALL
SELECT 'sellers' AS table_name, 'seller_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seller_id IS NULL) AS null_count,
       count(*) FILTER (WHERE seller_id IS NOT NULL AND regexp_full_match(seller_id, '\s*')) AS blank_count,
       count(DISTINCT seller_id) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(seller_id)) AS INTEGER) AS max_length
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_zip_code_prefix' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seller_zip_code_prefix IS NULL) AS null_count,
       count(*) FILTER (WHERE seller_zip_code_prefix IS NOT NULL AND regexp_full_match(seller_zip_code_prefix, '\s*')) AS blank_count,
       count(DISTINCT seller_zip_code_prefix) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(seller_zip_code_prefix)) AS INTEGER) AS max_length
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_city' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seller_city IS NULL) AS null_count,
       count(*) FILTER (WHERE seller_city IS NOT NULL AND regexp_full_match(seller_city, '\s*')) AS blank_count,
       count(DISTINCT seller_city) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(seller_city)) AS INTEGER) AS max_length
FROM sellers
UNION ALL
SELECT 'sellers' AS table_name, 'seller_state' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE seller_state IS NULL) AS null_count,
       count(*) FILTER (WHERE seller_state IS NOT NULL AND regexp_full_match(seller_state, '\s*')) AS blank_count,
       count(DISTINCT seller_state) AS distinct_count,
       CAST(0 AS BIGINT) AS cast_failures,
       CAST(max(length(seller_state)) AS INTEGER) AS max_length
FROM sellers
