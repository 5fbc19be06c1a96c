SELECT CAST(date_trunc('month', o.purchase_time) AS DATE) AS month,
       regexp_replace(lower(trim(p.payment_type)), '\s+', '_', 'g') AS payment_type,
       count(*) AS payments, count(DISTINCT p.order_id) AS orders, sum(p.payment_value) AS value
FROM c_payments p JOIN o ON p.order_id = o.order_id
GROUP BY 1, 2
