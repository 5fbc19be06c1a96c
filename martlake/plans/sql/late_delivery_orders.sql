SELECT order_id, customer_id, purchase_time, estimated, delivered,
       CAST(floor(epoch(delivered - estimated) / 86400) AS INTEGER) AS days_late
FROM o WHERE delivered > estimated
