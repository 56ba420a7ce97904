WITH monthly AS (
  SELECT lga_name, suburb_name, month_year, count(DISTINCT listing_id) AS listings,
    count(*) FILTER (WHERE has_availability = 't' AND price_per_night IS NOT NULL) AS priced_rows,
    quantile_cont(CAST(price_per_night AS DOUBLE), 0.5) FILTER (WHERE has_availability = 't') AS median_price
  FROM fact GROUP BY ALL
)
SELECT m.*, (m.median_price - p.median_price) / NULLIF(p.median_price, 0) * 100 AS median_price_change_pct
FROM monthly m LEFT JOIN monthly p
  ON p.lga_name = m.lga_name AND p.suburb_name = m.suburb_name AND p.month_year = m.month_year - INTERVAL 1 MONTH
