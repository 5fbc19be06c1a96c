, r AS (
  SELECT 'customers' AS table_name, count(*) FILTER (WHERE customer_id IS NULL) AS n,
         'customer id null' AS reason FROM customers
  UNION ALL SELECT 'geolocation', count(*) FILTER (WHERE geolocation_zip_code_prefix IS NULL),
         'zip code null' FROM geolocation
  UNION ALL SELECT 'order_items',
         count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL OR seller_id IS NULL),
         'order/cust/seller id null' FROM order_items
  UNION ALL SELECT 'order_payments', count(*) FILTER (WHERE order_id IS NULL),
         'order id null' FROM order_payments
  UNION ALL SELECT 'order_reviews', count(*) FILTER (WHERE review_id IS NULL OR order_id IS NULL),
         'review/order id null' FROM order_reviews
  UNION ALL SELECT 'orders', count(*) FILTER (WHERE order_id IS NULL OR customer_id IS NULL),
         'order or customer id null' FROM shop_orders
  UNION ALL SELECT 'category_translation', count(*) FILTER (WHERE product_category_name IS NULL),
         'category null' FROM category_translation
  UNION ALL SELECT 'products', count(*) FILTER (WHERE product_id IS NULL),
         'product id null' FROM products
  UNION ALL SELECT 'sellers', count(*) FILTER (WHERE seller_id IS NULL),
         'seller id null' FROM sellers)
SELECT r.table_name, d.loading_date, r.reason, r.n AS rows
FROM r, (VALUES ('2024-07-01'), ('2024-07-02')) d(loading_date)
WHERE r.n > 0
