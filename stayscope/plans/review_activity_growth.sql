WITH cur AS (
  SELECT f.lga_name, f.month_year, f.listing_id,
    bool_or(f.number_of_reviews IS NOT NULL AND p.number_of_reviews IS NOT NULL) AS compared,
    max(CASE WHEN f.number_of_reviews IS NOT NULL AND p.number_of_reviews IS NOT NULL THEN greatest(f.number_of_reviews - p.number_of_reviews, 0) END) AS increase
  FROM fact f LEFT JOIN listing_months p ON p.listing_id = f.listing_id AND p.month_year = f.month_year - INTERVAL 1 MONTH
  GROUP BY ALL
)
SELECT lga_name, month_year, count(*) FILTER (WHERE compared) AS compared_listings,
  CAST(COALESCE(sum(increase), 0) AS BIGINT) AS new_reviews
FROM cur GROUP BY ALL
