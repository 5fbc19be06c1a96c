, so AS (
  SELECT DISTINCT i.seller_id, o.order_id, o.delivered, o.estimated
  FROM c_items i JOIN o ON i.order_id = o.order_id),
s AS (
  SELECT seller_id, count(*) AS orders,
         count(*) FILTER (WHERE delivered IS NOT NULL AND estimated IS NOT NULL) AS delivered_orders,
         count(*) FILTER (WHERE delivered > estimated) AS late_orders,
         avg(epoch_us(delivered) - epoch_us(estimated)) FILTER (WHERE delivered > estimated) / 86400e6 AS avg_days_late
  FROM so GROUP BY 1),
shares AS (SELECT *, CASE WHEN delivered_orders > 0 THEN late_orders / delivered_orders END AS late_share FROM s)
SELECT seller_id, orders, delivered_orders, late_orders, late_share, avg_days_late,
       CASE WHEN late_share IS NOT NULL THEN rank() OVER (ORDER BY late_share NULLS LAST) END AS delivery_rank
FROM shares
