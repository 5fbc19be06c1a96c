, g AS (
  SELECT order_id, coalesce(sum(price), 0) + coalesce(sum(freight_value), 0) AS goods
  FROM c_items WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id),
pd AS (
  SELECT order_id, coalesce(sum(payment_value), 0) AS paid
  FROM c_payments WHERE order_id IN (SELECT order_id FROM o) GROUP BY order_id),
b AS (
  SELECT coalesce(g.order_id, pd.order_id) AS order_id, g.goods, pd.paid,
         CASE WHEN pd.paid IS NULL THEN 'no_payment'
              WHEN g.goods IS NULL THEN 'no_items'
              WHEN abs(coalesce(pd.paid, 0) - coalesce(g.goods, 0)) <= 0.05 THEN 'match'
              WHEN coalesce(pd.paid, 0) > coalesce(g.goods, 0) THEN 'over' ELSE 'under' END AS status
  FROM g FULL JOIN pd ON g.order_id = pd.order_id)
SELECT * FROM b WHERE status <> 'match'
