WITH mart AS (
  SELECT lga_name, month_year,
    count(*) FILTER (WHERE has_availability = 't') AS active_listings,
    quantile_cont(CAST(price_per_night AS DOUBLE), 0.5) FILTER (WHERE has_availability = 't') AS median_price,
    sum(estimated_revenue) AS total_estimated_revenue
  FROM fact GROUP BY lga_name, month_year
)
SELECT m.lga_name, m.month_year,
  (CAST(m.active_listings AS DOUBLE) - p.active_listings) / NULLIF(CAST(p.active_listings AS DOUBLE), 0) * 100 AS active_listings_growth_pct,
  (m.median_price - p.median_price) / NULLIF(p.median_price, 0) * 100 AS median_price_growth_pct,
  (CAST(m.total_estimated_revenue AS DOUBLE) - CAST(p.total_estimated_revenue AS DOUBLE)) / NULLIF(CAST(p.total_estimated_revenue AS DOUBLE), 0) * 100 AS revenue_growth_pct
FROM mart m LEFT JOIN mart p ON p.lga_name = m.lga_name AND p.month_year = m.month_year - INTERVAL 1 MONTH
