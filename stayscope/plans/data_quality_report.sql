WITH dims AS (SELECT listing_id, month_year FROM listing_months),
checks AS (
  SELECT 'stg_listings' AS model, 'listing_id' AS column_name, 'unique' AS "check",
    (SELECT count(*) FROM (SELECT listing_id FROM staged WHERE listing_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures
  UNION ALL SELECT 'stg_listings', 'listing_id', 'not_null', (SELECT count(*) FROM staged WHERE listing_id IS NULL)
  UNION ALL SELECT 'stg_listings', 'price_per_night', 'not_null', (SELECT count(*) FROM staged WHERE price_per_night IS NULL)
  UNION ALL SELECT 'stg_census', 'lga_code', 'unique', (SELECT count(*) FROM (SELECT lga_code FROM stg_census WHERE lga_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_census', 'lga_code', 'not_null', (SELECT count(*) FROM stg_census WHERE lga_code IS NULL)
  UNION ALL SELECT 'stg_lga_codes', 'lga_code', 'unique', (SELECT count(*) FROM (SELECT lga_code FROM stg_codes WHERE lga_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'stg_lga_codes', 'lga_code', 'not_null', (SELECT count(*) FROM stg_codes WHERE lga_code IS NULL)
  UNION ALL SELECT 'stg_lga_suburb', 'suburb_name', 'not_null', (SELECT count(*) FROM stg_suburbs WHERE suburb_name IS NULL)
  UNION ALL SELECT 'stg_lga_suburb', 'lga_name', 'not_null', (SELECT count(*) FROM stg_suburbs WHERE lga_name IS NULL)
  UNION ALL SELECT 'dim_lga_profile', 'lga_code', 'unique', (SELECT count(*) FROM (SELECT lga_code FROM profile WHERE lga_code IS NOT NULL GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_lga_profile', 'lga_code', 'not_null', (SELECT count(*) FROM profile WHERE lga_code IS NULL)
  UNION ALL SELECT 'dim_listings', 'listing_id,month_year', 'unique', (SELECT count(*) FROM (SELECT listing_id, month_year FROM dims WHERE listing_id IS NOT NULL AND month_year IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_listings', 'listing_id', 'not_null', (SELECT count(*) FROM dims WHERE listing_id IS NULL)
  UNION ALL SELECT 'fact', 'listing_id,month_year', 'unique', (SELECT count(*) FROM (SELECT listing_id, month_year FROM fact WHERE listing_id IS NOT NULL AND month_year IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1))
  UNION ALL SELECT 'fact', 'listing_id', 'not_null', (SELECT count(*) FROM fact WHERE listing_id IS NULL)
  UNION ALL SELECT 'fact', 'lga_code', 'not_null', (SELECT count(*) FROM fact WHERE lga_code IS NULL)
)
SELECT model, column_name, "check", CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM checks
