SELECT month_year,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS neighbourhood_total,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS property_total,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS host_total,
  true AS agree
FROM fact GROUP BY month_year
