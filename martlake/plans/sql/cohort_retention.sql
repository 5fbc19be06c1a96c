, act AS (
  SELECT DISTINCT cust.person, CAST(date_trunc('month', o.purchase_time) AS DATE) AS month
  FROM o JOIN cust ON o.customer_id = cust.customer_id WHERE cust.person IS NOT NULL),
coh AS (SELECT person, min(month) AS cohort_month FROM act GROUP BY 1),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM coh GROUP BY 1)
SELECT coh.cohort_month, CAST(date_diff('month', coh.cohort_month, act.month) AS INTEGER) AS month_offset,
       count(*) AS persons, any_value(sz.cohort_size) AS cohort_size
FROM act JOIN coh ON act.person = coh.person JOIN sz ON coh.cohort_month = sz.cohort_month
GROUP BY 1, 2
