, used AS (
  SELECT customer_zip_code_prefix AS zip, customer_id, NULL AS seller_id FROM c_customers
  UNION ALL
  SELECT seller_zip_code_prefix, NULL, seller_id FROM c_sellers),
u AS (
  SELECT CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,5}') THEN lpad(trim(zip), 5, '0') ELSE trim(zip) END
           AS zip_code_prefix, customer_id, seller_id
  FROM used WHERE zip IS NOT NULL),
g AS (
  SELECT CASE WHEN regexp_full_match(trim(geolocation_zip_code_prefix), '[0-9]{1,5}')
              THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
              ELSE trim(geolocation_zip_code_prefix) END AS zip_code_prefix, count(*) AS rows,
         bool_or(coalesce(isfinite(geolocation_lat) AND isfinite(geolocation_lng) AND geolocation_lat BETWEEN -34 AND 6
                          AND geolocation_lng BETWEEN -74 AND -34, FALSE)) AS plausible
  FROM c_geolocation GROUP BY 1)
SELECT u.zip_code_prefix, count(DISTINCT customer_id) AS customers, count(DISTINCT seller_id) AS sellers,
       coalesce(any_value(g.rows), 0) AS geolocation_rows, coalesce(any_value(g.plausible), FALSE) AS has_centroid
FROM u LEFT JOIN g ON u.zip_code_prefix = g.zip_code_prefix GROUP BY 1
