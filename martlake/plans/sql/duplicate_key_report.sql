, k AS (
  SELECT 'orders' AS t, n FROM (SELECT count(*) AS n FROM c_orders GROUP BY order_id)
  UNION ALL SELECT 'order_items', n FROM (SELECT count(*) AS n FROM c_items GROUP BY order_id, order_item_id)
  UNION ALL SELECT 'order_payments', n FROM (SELECT count(*) AS n FROM c_payments GROUP BY order_id, payment_sequential)
  UNION ALL SELECT 'order_reviews', n FROM (SELECT count(*) AS n FROM c_reviews GROUP BY review_id)
  UNION ALL SELECT 'customers', n FROM (SELECT count(*) AS n FROM c_customers GROUP BY customer_id)
  UNION ALL SELECT 'sellers', n FROM (SELECT count(*) AS n FROM c_sellers GROUP BY seller_id)
  UNION ALL SELECT 'products', n FROM (SELECT count(*) AS n FROM c_products GROUP BY product_id)
  UNION ALL SELECT 'category_translation', n FROM (SELECT count(*) AS n FROM c_translation GROUP BY product_category_name)
  UNION ALL SELECT 'geolocation', n FROM (SELECT count(*) AS n FROM c_geolocation GROUP BY geolocation_zip_code_prefix)),
d AS (
  SELECT 'orders' AS t, count(*) AS dr FROM (SELECT DISTINCT * FROM c_orders)
  UNION ALL SELECT 'order_items', count(*) FROM (SELECT DISTINCT * FROM c_items)
  UNION ALL SELECT 'order_payments', count(*) FROM (SELECT DISTINCT * FROM c_payments)
  UNION ALL SELECT 'order_reviews', count(*) FROM (SELECT DISTINCT * FROM c_reviews)
  UNION ALL SELECT 'customers', count(*) FROM (SELECT DISTINCT * FROM c_customers)
  UNION ALL SELECT 'sellers', count(*) FROM (SELECT DISTINCT * FROM c_sellers)
  UNION ALL SELECT 'products', count(*) FROM (SELECT DISTINCT * FROM c_products)
  UNION ALL SELECT 'category_translation', count(*) FROM (SELECT DISTINCT * FROM c_translation)
  UNION ALL SELECT 'geolocation', count(*) FROM (SELECT DISTINCT * FROM c_geolocation))
SELECT k.t AS table_name, CAST(sum(k.n) AS BIGINT) AS rows, count(*) AS distinct_keys,
       count(*) FILTER (WHERE k.n > 1) AS repeated_keys,
       CAST(sum(k.n) - any_value(d.dr) AS BIGINT) AS exact_repeat_rows
FROM k JOIN d ON k.t = d.t GROUP BY 1
