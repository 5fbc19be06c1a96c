, v AS (
  SELECT o.order_id, cust.customer_state, sum(i.price) AS value
  FROM o JOIN c_items i ON o.order_id = i.order_id
  LEFT JOIN cust ON o.customer_id = cust.customer_id
  GROUP BY 1, 2 HAVING sum(i.price) IS NOT NULL),
r AS (
  SELECT customer_state, value,
         row_number() OVER (PARTITION BY customer_state ORDER BY value) AS rn,
         count(*) OVER (PARTITION BY customer_state) AS n
  FROM v)
SELECT customer_state, any_value(n) AS orders,
       min(value) FILTER (WHERE rn >= ceil(0.5 * n)) AS p50,
       min(value) FILTER (WHERE rn >= ceil(0.9 * n)) AS p90,
       min(value) FILTER (WHERE rn >= ceil(0.99 * n)) AS p99
FROM r GROUP BY 1
