WITH cur AS (
  SELECT f.lga_name, f.month_year, f.listing_id,
    bool_or(f.price_per_night IS NOT NULL AND p.price_per_night IS NOT NULL) AS compared,
    bool_or(f.price_per_night IS NOT NULL AND p.price_per_night IS NOT NULL AND f.price_per_night <> p.price_per_night) AS changed
  FROM fact f LEFT JOIN listing_months p ON p.listing_id = f.listing_id AND p.month_year = f.month_year - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT lga_name, month_year, count(*) FILTER (WHERE compared) AS compared, count(*) FILTER (WHERE changed) AS changed,
  CAST(count(*) FILTER (WHERE changed) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE compared), 0) AS change_rate
FROM cur GROUP BY ALL
