, g AS (
  SELECT CASE WHEN regexp_full_match(trim(geolocation_zip_code_prefix), '[0-9]{1,5}')
              THEN lpad(trim(geolocation_zip_code_prefix), 5, '0')
              ELSE trim(geolocation_zip_code_prefix) END AS zip_code_prefix,
         geolocation_lat AS lat, geolocation_lng AS lng
  FROM c_geolocation),
pts AS (
  SELECT DISTINCT zip_code_prefix, lat, lng FROM g
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND isfinite(lat) AND isfinite(lng)
    AND lat BETWEEN -34 AND 6 AND lng BETWEEN -74 AND -34),
pa AS (SELECT zip_code_prefix, count(*) AS points, avg(lat) AS lat, avg(lng) AS lng FROM pts GROUP BY 1)
SELECT r.zip_code_prefix, r.rows, coalesce(pa.points, 0) AS points, pa.lat, pa.lng
FROM (SELECT zip_code_prefix, count(*) AS rows FROM g GROUP BY 1) r
LEFT JOIN pa ON r.zip_code_prefix = pa.zip_code_prefix
