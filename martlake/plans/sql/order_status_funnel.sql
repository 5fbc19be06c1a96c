SELECT CAST(date_trunc('month', o.purchase_time) AS DATE) AS month, s.order_status,
       count(*) AS orders
FROM (SELECT DISTINCT order_id, lower(trim(order_status)) AS order_status FROM c_orders) s
JOIN o ON s.order_id = o.order_id
GROUP BY 1, 2
