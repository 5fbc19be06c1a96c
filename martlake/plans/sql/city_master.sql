, places AS (
  SELECT customer_city AS spelling, customer_state AS state, customer_zip_code_prefix AS zip, customer_id, NULL AS seller_id
  FROM c_customers
  UNION ALL
  SELECT seller_city, seller_state, seller_zip_code_prefix, NULL, seller_id FROM c_sellers
  UNION ALL
  SELECT geolocation_city, geolocation_state, geolocation_zip_code_prefix, NULL, NULL FROM c_geolocation),
named AS (
  SELECT trim(regexp_replace(strip_accents(lower(split_part(spelling, '/', 1))), '\s+', ' ', 'g')) AS city,
         upper(trim(state)) AS state, spelling, customer_id, seller_id,
         CASE WHEN regexp_full_match(trim(zip), '[0-9]{1,5}') THEN lpad(trim(zip), 5, '0') ELSE trim(zip) END AS zip
  FROM places WHERE lower(trim(spelling)) <> 'n/a')
SELECT city, state, count(DISTINCT spelling) AS spellings, count(DISTINCT customer_id) AS customers,
       count(DISTINCT seller_id) AS sellers, count(DISTINCT zip) AS zip_prefixes
FROM named WHERE city <> '' GROUP BY 1, 2
