, fact_items AS (
  SELECT count(*) AS n FROM c_items i
  LEFT JOIN c_orders co ON i.order_id = co.order_id
  LEFT JOIN c_products p ON i.product_id = p.product_id),
dim_c AS (
  SELECT count(*) AS n FROM c_customers c
  LEFT JOIN c_geolocation g ON c.customer_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_s AS (
  SELECT count(*) AS n FROM c_sellers s
  LEFT JOIN c_geolocation g ON s.seller_zip_code_prefix = g.geolocation_zip_code_prefix),
dim_p AS (
  SELECT count(*) AS n FROM c_products p
  LEFT JOIN c_translation t ON p.product_category_name = t.product_category_name)
SELECT 'fact_order_items' AS table_name, (SELECT n FROM fact_items) AS rows
UNION ALL SELECT 'fact_orders', (SELECT count(*) FROM c_orders)
UNION ALL SELECT 'dim_customer', (SELECT n FROM dim_c)
UNION ALL SELECT 'dim_seller', (SELECT n FROM dim_s)
UNION ALL SELECT 'dim_product', (SELECT n FROM dim_p)
