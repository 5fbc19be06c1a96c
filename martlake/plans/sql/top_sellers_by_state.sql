, rev AS (
  SELECT i.seller_id, sum(i.price) AS revenue
  FROM c_items i JOIN o ON i.order_id = o.order_id GROUP BY 1 HAVING sum(i.price) IS NOT NULL),
st AS (
  SELECT seller_id, min(seller_state) AS seller_state FROM c_sellers GROUP BY 1
  HAVING min(seller_state) IS NOT NULL),
r AS (
  SELECT st.seller_state, rev.seller_id, rev.revenue,
         row_number() OVER (PARTITION BY st.seller_state ORDER BY rev.revenue DESC, rev.seller_id) AS rank
  FROM rev JOIN st ON rev.seller_id = st.seller_id)
SELECT seller_state, CAST(rank AS INTEGER) AS rank, seller_id, revenue FROM r WHERE rank <= 10
