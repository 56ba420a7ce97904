SELECT *,
  CAST(active_listings AS DOUBLE) / NULLIF(total_listings, 0) * 100 AS active_listing_rate,
  CAST(total_estimated_revenue AS DOUBLE) / NULLIF(active_listings, 0) AS rev_per_active_listing,
  lag(active_listings) OVER (PARTITION BY lga_name ORDER BY month_year) AS prev_month_active_listings
FROM (
  SELECT lga_name, month_year,
    count(listing_id) AS total_listings,
    count(*) FILTER (WHERE has_availability = 't') AS active_listings,
    min(price_per_night) FILTER (WHERE has_availability = 't') AS min_price,
    max(price_per_night) FILTER (WHERE has_availability = 't') AS max_price,
    CAST(sum(price_per_night) FILTER (WHERE has_availability = 't') AS DOUBLE)
      / count(price_per_night) FILTER (WHERE has_availability = 't') AS avg_price,
    quantile_cont(CAST(price_per_night AS DOUBLE), 0.5) FILTER (WHERE has_availability = 't') AS median_price,
    CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS total_estimated_revenue
  FROM fact GROUP BY lga_name, month_year
)
