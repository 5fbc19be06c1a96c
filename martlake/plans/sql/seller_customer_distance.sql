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
sz AS (
  SELECT seller_id, min(CASE WHEN regexp_full_match(trim(seller_zip_code_prefix), '[0-9]{1,5}')
                             THEN lpad(trim(seller_zip_code_prefix), 5, '0')
                             ELSE trim(seller_zip_code_prefix) END) AS zip
  FROM c_sellers GROUP BY 1),
cz AS (
  SELECT customer_id, min(CASE WHEN regexp_full_match(trim(customer_zip_code_prefix), '[0-9]{1,5}')
                               THEN lpad(trim(customer_zip_code_prefix), 5, '0')
                               ELSE trim(customer_zip_code_prefix) END) AS zip
  FROM c_customers GROUP BY 1)
SELECT i.order_id, i.order_item_id, i.seller_id, o.customer_id,
       2 * 6371.0 * asin(sqrt(pow(sin(radians(cc.lat - sc.lat) / 2), 2)
         + cos(radians(sc.lat)) * cos(radians(cc.lat)) * pow(sin(radians(cc.lng - sc.lng) / 2), 2)))
         AS distance_km
FROM c_items i JOIN o ON i.order_id = o.order_id
LEFT JOIN sz ON i.seller_id = sz.seller_id LEFT JOIN cen sc ON sz.zip = sc.zip_code_prefix
LEFT JOIN cz ON o.customer_id = cz.customer_id LEFT JOIN cen cc ON cz.zip = cc.zip_code_prefix
