SELECT month_year, count(*) AS listings, count(DISTINCT host_id) AS hosts,
  count(*) FILTER (WHERE has_availability = 't') AS active_listings,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.5) FILTER (WHERE has_availability = 't') AS median_price,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS total_estimated_revenue
FROM revenue GROUP BY month_year
