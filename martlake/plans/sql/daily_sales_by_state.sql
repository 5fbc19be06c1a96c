, per_order AS (
  SELECT order_id, count(*) AS items, sum(price) AS revenue
  FROM c_items WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id)
SELECT CAST(o.purchase_time AS DATE) AS purchase_date, cust.customer_state, count(*) AS orders,
       CAST(coalesce(sum(p.items), 0) AS BIGINT) AS items, coalesce(sum(p.revenue), 0) AS revenue
FROM o LEFT JOIN cust ON o.customer_id = cust.customer_id
LEFT JOIN per_order p ON o.order_id = p.order_id
GROUP BY 1, 2
