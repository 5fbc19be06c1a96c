, so AS (
  SELECT i.seller_id, i.order_id, count(*) AS items, sum(i.price) AS revenue,
         sum(i.freight_value) AS freight
  FROM c_items i JOIN o ON i.order_id = o.order_id GROUP BY 1, 2),
rv AS (
  SELECT order_id, count(*) AS reviews, sum(review_score) AS score_sum, count(review_score) AS scored
  FROM c_reviews GROUP BY 1)
SELECT so.seller_id, CAST(sum(so.items) AS BIGINT) AS items, count(*) AS orders,
       sum(so.revenue) AS revenue, sum(so.freight) AS freight,
       CAST(coalesce(sum(rv.reviews), 0) AS BIGINT) AS reviews,
       sum(rv.score_sum) / sum(rv.scored) AS avg_review_score,
       count(*) FILTER (WHERE o.delivered > o.estimated) AS late_orders
FROM so JOIN o ON so.order_id = o.order_id LEFT JOIN rv ON so.order_id = rv.order_id
GROUP BY 1
