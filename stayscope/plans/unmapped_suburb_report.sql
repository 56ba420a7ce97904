SELECT suburb_name, count(*) AS listing_months, count(DISTINCT listing_id) AS listings
FROM listing_months m
WHERE NOT EXISTS (SELECT 1 FROM stg_suburbs s WHERE s.suburb_name = m.suburb_name)
GROUP BY suburb_name
