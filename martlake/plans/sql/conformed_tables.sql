-- Conformed tables over the raw extract views, in DuckDB SQL: the declared
-- casts (lenient; bad text becomes NULL) and the required-key filter.
-- Query files continue this WITH list with their own CTEs and a final SELECT.
WITH
c_customers AS (
  SELECT * FROM customers WHERE customer_id IS NOT NULL),
c_sellers AS (
  SELECT * FROM sellers WHERE seller_id IS NOT NULL),
c_translation AS (
  SELECT * FROM category_translation WHERE product_category_name IS NOT NULL),
c_geolocation AS (
  SELECT geolocation_zip_code_prefix,
         TRY_CAST(geolocation_lat AS DOUBLE) AS geolocation_lat,
         TRY_CAST(geolocation_lng AS DOUBLE) AS geolocation_lng,
         geolocation_city, geolocation_state
  FROM geolocation WHERE geolocation_zip_code_prefix IS NOT NULL),
c_orders AS (
  SELECT order_id, customer_id, order_status,
         TRY_CAST(order_purchase_timestamp AS TIMESTAMP) AS order_purchase_timestamp,
         TRY_CAST(order_approved_at AS TIMESTAMP) AS order_approved_at,
         TRY_CAST(order_delivered_carrier_date AS TIMESTAMP) AS order_delivered_carrier_date,
         TRY_CAST(order_delivered_customer_date AS TIMESTAMP) AS order_delivered_customer_date,
         TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) AS order_estimated_delivery_date
  FROM shop_orders WHERE order_id IS NOT NULL AND customer_id IS NOT NULL),
c_items AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(order_item_id, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(order_item_id, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(order_item_id, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS order_item_id,
         product_id, seller_id,
         TRY_CAST(shipping_limit_date AS TIMESTAMP) AS shipping_limit_date,
         TRY_CAST(price AS FLOAT) AS price,
         TRY_CAST(freight_value AS FLOAT) AS freight_value
  FROM order_items
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL AND seller_id IS NOT NULL),
c_payments AS (
  SELECT order_id,
         CASE WHEN regexp_full_match(payment_sequential, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(payment_sequential, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(payment_sequential, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS payment_sequential,
         payment_type,
         CASE WHEN regexp_full_match(payment_installments, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(payment_installments, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(payment_installments, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS payment_installments,
         TRY_CAST(payment_value AS FLOAT) AS payment_value
  FROM order_payments WHERE order_id IS NOT NULL),
c_reviews AS (
  SELECT review_id, order_id,
         CASE WHEN regexp_full_match(review_score, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(review_score, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(review_score, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS review_score,
         review_comment_title, review_comment_message,
         TRY_CAST(review_creation_date AS TIMESTAMP) AS review_creation_date,
         TRY_CAST(review_answer_timestamp AS TIMESTAMP) AS review_answer_timestamp
  FROM order_reviews WHERE review_id IS NOT NULL AND order_id IS NOT NULL),
c_products AS (
  SELECT product_id, product_category_name,
         CASE WHEN regexp_full_match(product_name_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(product_name_lenght, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(product_name_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS product_name_lenght,
         CASE WHEN regexp_full_match(product_description_lenght, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(product_description_lenght, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(product_description_lenght, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS product_description_lenght,
         CASE WHEN regexp_full_match(product_photos_qty, '\s*[+-]?(\d+\.?\d*|\.\d*)\s*')
              THEN TRY_CAST(regexp_extract(product_photos_qty, '^\s*([+-]?)', 1) || '0'
                            || regexp_extract(product_photos_qty, '^\s*[+-]?(\d*)', 1) AS INTEGER) END
           AS product_photos_qty,
         TRY_CAST(product_weight_g AS FLOAT) AS product_weight_g,
         TRY_CAST(product_length_cm AS FLOAT) AS product_length_cm,
         TRY_CAST(product_height_cm AS FLOAT) AS product_height_cm,
         TRY_CAST(product_width_cm AS FLOAT) AS product_width_cm
  FROM products WHERE product_id IS NOT NULL),
-- one row per order with a purchase time
o AS (
  SELECT order_id, min(customer_id) AS customer_id,
         min(order_purchase_timestamp) AS purchase_time,
         min(order_delivered_carrier_date) AS carrier_time,
         max(order_delivered_customer_date) AS delivered,
         max(order_estimated_delivery_date) AS estimated
  FROM c_orders GROUP BY order_id HAVING min(order_purchase_timestamp) IS NOT NULL),
-- one row per customer id: person and state
cust AS (
  SELECT customer_id, min(customer_unique_id) AS person, min(customer_state) AS customer_state
  FROM c_customers GROUP BY customer_id)
