SELECT host_id, lga_name, month_year,
  count(DISTINCT listing_id) AS num_listings,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS total_estimated_revenue,
  CAST(sum(estimated_revenue) / NULLIF(count(DISTINCT host_id), 0) AS DECIMAL(38,2)) AS revenue_per_host
FROM fact GROUP BY ALL
