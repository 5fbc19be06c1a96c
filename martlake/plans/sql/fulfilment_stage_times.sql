, a AS (SELECT order_id, min(order_approved_at) AS approved FROM c_orders GROUP BY 1),
stages AS (
  SELECT date_trunc('month', purchase_time)::DATE AS month, 'approval' AS stage,
         epoch_us(approved) - epoch_us(purchase_time) AS micros
  FROM o JOIN a USING (order_id)
  UNION ALL
  SELECT date_trunc('month', purchase_time)::DATE, 'handling', epoch_us(carrier_time) - epoch_us(approved)
  FROM o JOIN a USING (order_id)
  UNION ALL
  SELECT date_trunc('month', purchase_time)::DATE, 'transit', epoch_us(delivered) - epoch_us(carrier_time) FROM o),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month, stage, micros >= 0 ORDER BY micros) AS place,
         count(*) OVER (PARTITION BY month, stage, micros >= 0) AS n
  FROM stages)
SELECT month, stage, count(micros) AS orders, count(*) FILTER (WHERE micros < 0) AS reversed,
       min(micros) FILTER (WHERE micros >= 0 AND place >= ceil(0.5 * n)) / 3600e6 AS p50_hours,
       min(micros) FILTER (WHERE micros >= 0 AND place >= ceil(0.9 * n)) / 3600e6 AS p90_hours
FROM ranked GROUP BY 1, 2
