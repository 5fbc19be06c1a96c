, pc AS (
  SELECT product_id, min(product_category_name) AS cat FROM c_products GROUP BY 1),
en AS (
  SELECT product_category_name, min(product_category_name_english) AS english
  FROM c_translation GROUP BY 1),
oc AS (
  SELECT DISTINCT i.order_id, coalesce(en.english, pc.cat) AS category
  FROM c_items i JOIN o ON i.order_id = o.order_id
  LEFT JOIN pc ON i.product_id = pc.product_id
  LEFT JOIN en ON pc.cat = en.product_category_name),
told AS (
  SELECT oc.category, r.review_score IN (1, 2) AS low,
         list_distinct(regexp_extract_all(lower(r.review_comment_message), '\p{L}[\p{L}\p{M}]*')) AS words
  FROM oc JOIN c_reviews r ON oc.order_id = r.order_id
  WHERE r.review_score IS NOT NULL AND r.review_comment_message IS NOT NULL),
shares AS (SELECT category, avg(low::INTEGER) AS category_low_share FROM told GROUP BY 1),
held AS (SELECT category, low, unnest(words) AS word FROM told)
SELECT h.category, h.word, count(*) AS reviews, count(*) FILTER (WHERE h.low) AS low_reviews,
       count(*) FILTER (WHERE h.low) / count(*) AS low_share, any_value(s.category_low_share) AS category_low_share
FROM held h JOIN shares s ON h.category IS NOT DISTINCT FROM s.category
GROUP BY 1, 2
