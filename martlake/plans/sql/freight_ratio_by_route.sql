, st AS (SELECT seller_id, min(seller_state) AS seller_state FROM c_sellers GROUP BY 1),
x AS (
  SELECT st.seller_state, cust.customer_state, i.price, i.freight_value
  FROM c_items i JOIN o ON i.order_id = o.order_id
  JOIN cust ON o.customer_id = cust.customer_id
  JOIN st ON i.seller_id = st.seller_id)
SELECT seller_state, customer_state, count(*) AS items, sum(price) AS price,
       sum(freight_value) AS freight,
       CASE WHEN sum(price) <> 0 THEN sum(freight_value) / sum(price) END AS freight_ratio
FROM x WHERE seller_state IS NOT NULL AND customer_state IS NOT NULL
GROUP BY 1, 2
