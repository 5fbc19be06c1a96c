SELECT CAST(isodow(purchase_time) AS INTEGER) AS weekday, CAST(hour(purchase_time) AS INTEGER) AS hour,
       count(*) AS orders
FROM o GROUP BY 1, 2
