SELECT property_type, room_type, accommodates, month_year,
  count(listing_id) AS total_listings,
  count(*) FILTER (WHERE has_availability = 't') AS active_listings,
  CAST(sum(price_per_night) AS DOUBLE) / count(price_per_night) AS avg_price,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS total_revenue,
  avg(CAST(availability_30 AS DOUBLE)) AS avg_availability_30
FROM fact GROUP BY ALL
