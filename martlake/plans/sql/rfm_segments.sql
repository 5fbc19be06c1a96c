, op AS (
  SELECT o.order_id, o.purchase_time, cust.person
  FROM o JOIN cust ON o.customer_id = cust.customer_id WHERE cust.person IS NOT NULL),
rev AS (SELECT order_id, sum(price) AS revenue FROM c_items GROUP BY 1),
per AS (
  SELECT op.person, max(op.purchase_time) AS last_purchase, count(*) AS frequency,
         coalesce(sum(rev.revenue), 0) AS monetary
  FROM op LEFT JOIN rev ON op.order_id = rev.order_id GROUP BY 1),
x AS (
  SELECT person, CAST(floor(epoch((SELECT max(purchase_time) FROM o) - last_purchase) / 86400) AS INTEGER)
           AS recency_days, frequency, monetary FROM per)
SELECT person AS customer_unique_id, recency_days, frequency, monetary,
       CAST(6 - (1 + floor(5 * (rank() OVER (ORDER BY recency_days) - 1) / count(*) OVER ())) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY monetary) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM x
