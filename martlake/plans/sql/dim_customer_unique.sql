, g AS (
  SELECT CASE WHEN regexp_full_match(trim(geolocation_zip_code_prefix), '[0-9]{1,5}')
              THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
              ELSE trim(geolocation_zip_code_prefix) END AS zip_code_prefix,
         geolocation_lat AS lat, geolocation_lng AS lng
  FROM c_geolocation),
cen AS (
  SELECT zip_code_prefix, avg(lat) AS lat, avg(lng) AS lng FROM (
    SELECT DISTINCT zip_code_prefix, lat, lng FROM g
    WHERE lat IS NOT NULL AND lng IS NOT NULL AND isfinite(lat) AND isfinite(lng)
      AND lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -34) GROUP BY 1),
per AS (
  SELECT customer_id, min(customer_unique_id) AS customer_unique_id,
         min(CASE WHEN regexp_full_match(trim(customer_zip_code_prefix), '[0-9]{1,5}')
                  THEN lpad(trim(customer_zip_code_prefix), 5, '0')
                  ELSE trim(customer_zip_code_prefix) END) AS customer_zip_code_prefix,
         min(customer_city) AS customer_city, min(customer_state) AS customer_state
  FROM c_customers GROUP BY 1)
SELECT per.*, cen.lat, cen.lng
FROM per LEFT JOIN cen ON per.customer_zip_code_prefix = cen.zip_code_prefix
