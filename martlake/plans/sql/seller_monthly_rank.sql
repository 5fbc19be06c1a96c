, m AS (
  SELECT i.seller_id, CAST(date_trunc('month', o.purchase_time) AS DATE) AS month,
         sum(i.price) AS revenue
  FROM c_items i JOIN o ON i.order_id = o.order_id GROUP BY 1, 2 HAVING sum(i.price) IS NOT NULL)
SELECT seller_id, month, revenue,
       CAST(dense_rank() OVER (PARTITION BY month ORDER BY revenue DESC) AS INTEGER) AS rank,
       lag(revenue) OVER (PARTITION BY seller_id ORDER BY month) AS prev_revenue,
       revenue - lag(revenue) OVER (PARTITION BY seller_id ORDER BY month) AS change
FROM m
