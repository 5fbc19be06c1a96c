, op AS (
  SELECT o.order_id, o.purchase_time, cust.person
  FROM o JOIN cust ON o.customer_id = cust.customer_id WHERE cust.person IS NOT NULL),
g AS (
  SELECT person, epoch(purchase_time - lag(purchase_time) OVER (PARTITION BY person ORDER BY purchase_time, order_id)) / 86400 AS gap
  FROM op)
SELECT person AS customer_unique_id, count(*) AS orders, avg(gap) AS mean_gap_days,
       max(gap) AS max_gap_days
FROM g GROUP BY 1 HAVING count(*) >= 2
