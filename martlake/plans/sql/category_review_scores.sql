, pc AS (
  SELECT product_id, min(product_category_name) AS cat FROM c_products GROUP BY 1),
en AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM c_translation GROUP BY 1),
oc AS (
  SELECT DISTINCT i.order_id, coalesce(en.english, pc.cat) AS category
  FROM c_items i JOIN o ON i.order_id = o.order_id
  LEFT JOIN pc ON i.product_id = pc.product_id
  LEFT JOIN en ON pc.cat = en.product_category_name)
SELECT oc.category, count(*) AS reviews, count(r.review_score) AS scored,
       avg(r.review_score) AS avg_score,
       CASE WHEN count(r.review_score) > 0
            THEN count(*) FILTER (WHERE r.review_score IN (1, 2)) / count(r.review_score) END AS low_share
FROM oc JOIN c_reviews r ON oc.order_id = r.order_id
GROUP BY 1
