, op AS (
  SELECT o.order_id, o.purchase_time, o.customer_id, cust.person
  FROM o JOIN cust ON o.customer_id = cust.customer_id WHERE cust.person IS NOT NULL),
per AS (
  SELECT person, count(*) AS orders,
         arg_min(customer_id, (purchase_time, order_id)) AS first_customer
  FROM op GROUP BY 1)
SELECT cust.customer_state, count(*) AS persons,
       count(*) FILTER (WHERE per.orders >= 2) AS repeat_persons,
       count(*) FILTER (WHERE per.orders >= 2) / count(*) AS repeat_share
FROM per LEFT JOIN cust ON per.first_customer = cust.customer_id
GROUP BY 1
