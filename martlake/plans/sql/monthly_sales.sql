, per_order AS (
  SELECT order_id, count(*) AS items, sum(price) AS revenue, sum(freight_value) AS freight
  FROM c_items WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id)
SELECT CAST(date_trunc('month', o.purchase_time) AS DATE) AS month, count(*) AS orders,
       CAST(coalesce(sum(p.items), 0) AS BIGINT) AS items,
       coalesce(sum(p.revenue), 0) AS revenue, coalesce(sum(p.freight), 0) AS freight
FROM o LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1
