, rel AS (
  SELECT 'order_items.order_id>orders' AS relationship, i.order_id AS v,
         i.order_id IN (SELECT order_id FROM c_orders) AS matched FROM c_items i
  UNION ALL SELECT 'order_items.product_id>products', product_id,
         product_id IN (SELECT product_id FROM c_products) FROM c_items
  UNION ALL SELECT 'order_items.seller_id>sellers', seller_id,
         seller_id IN (SELECT seller_id FROM c_sellers) FROM c_items
  UNION ALL SELECT 'order_payments.order_id>orders', order_id,
         order_id IN (SELECT order_id FROM c_orders) FROM c_payments
  UNION ALL SELECT 'order_reviews.order_id>orders', order_id,
         order_id IN (SELECT order_id FROM c_orders) FROM c_reviews
  UNION ALL SELECT 'orders.customer_id>customers', customer_id,
         customer_id IN (SELECT customer_id FROM c_customers) FROM c_orders
  UNION ALL SELECT 'customers.customer_zip_code_prefix>geolocation', customer_zip_code_prefix,
         customer_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM c_geolocation) FROM c_customers
  UNION ALL SELECT 'sellers.seller_zip_code_prefix>geolocation', seller_zip_code_prefix,
         seller_zip_code_prefix IN (SELECT geolocation_zip_code_prefix FROM c_geolocation) FROM c_sellers
  UNION ALL SELECT 'products.product_category_name>category_translation', product_category_name,
         product_category_name IN (SELECT product_category_name FROM c_translation) FROM c_products)
SELECT relationship, count(*) AS child_rows, count(*) FILTER (WHERE NOT matched) AS orphan_rows,
       count(DISTINCT v) FILTER (WHERE NOT matched) AS orphan_keys
FROM rel WHERE v IS NOT NULL GROUP BY 1
