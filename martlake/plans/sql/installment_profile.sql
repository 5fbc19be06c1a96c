SELECT p.payment_installments, count(*) AS payments, count(DISTINCT p.order_id) AS orders,
       sum(p.payment_value) AS total_value, avg(p.payment_value) AS avg_value
FROM c_payments p JOIN o ON p.order_id = o.order_id
WHERE regexp_replace(lower(trim(p.payment_type)), '\s+', '_', 'g') = 'credit_card'
GROUP BY 1
