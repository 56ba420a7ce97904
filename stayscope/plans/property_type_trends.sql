WITH monthly AS (
  SELECT property_type, room_type, month_year,
    CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night) AS avg_price,
    avg(CAST(availability_30 AS DOUBLE)) AS avg_availability_30
  FROM fact GROUP BY ALL
)
SELECT m.property_type, m.room_type, m.month_year, m.avg_price, m.avg_availability_30,
  m.avg_price - p.avg_price AS price_change,
  m.avg_availability_30 - p.avg_availability_30 AS availability_change
FROM monthly m LEFT JOIN monthly p
  ON p.property_type IS NOT DISTINCT FROM m.property_type AND p.room_type IS NOT DISTINCT FROM m.room_type
  AND p.month_year = m.month_year - INTERVAL 1 MONTH
