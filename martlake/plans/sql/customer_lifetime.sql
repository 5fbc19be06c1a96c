, op AS (
  SELECT o.order_id, o.purchase_time, cust.person
  FROM o JOIN cust ON o.customer_id = cust.customer_id WHERE cust.person IS NOT NULL),
rev AS (
  SELECT order_id, sum(price) AS revenue FROM c_items GROUP BY 1),
per AS (
  SELECT op.person, count(*) AS orders, min(op.purchase_time) AS first_purchase,
         max(op.purchase_time) AS last_purchase, sum(rev.revenue) AS revenue
  FROM op LEFT JOIN rev ON op.order_id = rev.order_id GROUP BY 1),
ids AS (
  SELECT person, count(*) AS customer_ids FROM cust WHERE person IS NOT NULL GROUP BY 1),
persons AS (
  SELECT DISTINCT customer_unique_id AS person FROM c_customers WHERE customer_unique_id IS NOT NULL)
SELECT persons.person AS customer_unique_id, coalesce(ids.customer_ids, 0) AS customer_ids,
       coalesce(per.orders, 0) AS orders, per.first_purchase, per.last_purchase, per.revenue
FROM persons LEFT JOIN ids ON persons.person = ids.person LEFT JOIN per ON persons.person = per.person
