, pc AS (
  SELECT product_id, min(product_category_name) AS cat FROM c_products GROUP BY 1),
en AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM c_translation GROUP BY 1),
ic AS (
  SELECT i.*, coalesce(en.english, pc.cat) AS category
  FROM c_items i JOIN o ON i.order_id = o.order_id
  LEFT JOIN pc ON i.product_id = pc.product_id
  LEFT JOIN en ON pc.cat = en.product_category_name)
SELECT category, count(*) AS items, count(DISTINCT order_id) AS orders,
       count(DISTINCT product_id) AS products, sum(price) AS revenue
FROM ic GROUP BY 1
