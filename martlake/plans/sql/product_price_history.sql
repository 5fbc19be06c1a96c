SELECT i.product_id, CAST(date_trunc('month', o.purchase_time) AS DATE) AS month,
       count(*) AS items, count(i.price) AS priced, min(i.price) AS min_price,
       max(i.price) AS max_price, avg(i.price) AS avg_price
FROM c_items i JOIN o ON i.order_id = o.order_id GROUP BY 1, 2
