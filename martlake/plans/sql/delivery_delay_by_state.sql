SELECT cust.customer_state, count(*) AS delivered_orders,
       avg(epoch(o.delivered - o.estimated) / 86400) AS avg_delay_days,
       count(*) FILTER (WHERE o.delivered > o.estimated) AS late_orders,
       count(*) FILTER (WHERE o.delivered > o.estimated) / count(*) AS late_share
FROM o LEFT JOIN cust ON o.customer_id = cust.customer_id
WHERE o.delivered IS NOT NULL AND o.estimated IS NOT NULL
GROUP BY 1
