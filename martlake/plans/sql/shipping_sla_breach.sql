, x AS (
  SELECT i.seller_id, i.shipping_limit_date, o.carrier_time
  FROM c_items i JOIN o ON i.order_id = o.order_id)
SELECT seller_id, count(*) AS items,
       count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND carrier_time IS NOT NULL) AS checked,
       count(*) FILTER (WHERE carrier_time > shipping_limit_date) AS breaches,
       CASE WHEN count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND carrier_time IS NOT NULL) > 0
            THEN count(*) FILTER (WHERE carrier_time > shipping_limit_date)
                 / count(*) FILTER (WHERE shipping_limit_date IS NOT NULL AND carrier_time IS NOT NULL) END
         AS breach_share
FROM x GROUP BY 1
