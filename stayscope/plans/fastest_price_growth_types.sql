WITH monthly AS (
  SELECT property_type, month_year, CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night) AS mean_price
  FROM fact WHERE property_type IS NOT NULL GROUP BY ALL HAVING count(price_per_night) > 0
), span AS (
  SELECT property_type, count(*) AS months, min(month_year) AS first_month, max(month_year) AS last_month,
    arg_min(mean_price, month_year) AS first_price, arg_max(mean_price, month_year) AS last_price
  FROM monthly GROUP BY property_type HAVING count(*) >= 2
)
SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, property_type ASC) AS INTEGER) AS rank,
  property_type, first_month, last_month, first_price, last_price, growth_pct
FROM (SELECT *, (last_price - first_price) / NULLIF(first_price, 0) * 100 AS growth_pct FROM span)
ORDER BY rank LIMIT 10
