WITH s AS (
  SELECT *,
    has_availability = 't' AND availability_30 IS NOT NULL AS known,
    lag(month_year) OVER w IS NOT NULL AS has_prev,
    price_per_night IS DISTINCT FROM lag(price_per_night) OVER w AS changed
  FROM revenue WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)
)
SELECT host_id, count(DISTINCT listing_id) AS listings,
  CAST(sum(review_scores_rating) AS DOUBLE) / count(review_scores_rating) AS avg_rating,
  min(review_scores_rating) AS min_rating,
  CAST(sum(booked_nights) FILTER (WHERE known) AS DOUBLE) / NULLIF(30 * count(*) FILTER (WHERE known), 0) AS occupancy_rate,
  CAST(sum(estimated_revenue) AS DECIMAL(38,2)) AS total_revenue,
  CAST(count(*) FILTER (WHERE has_prev AND changed) AS DOUBLE) / NULLIF(count(*) FILTER (WHERE has_prev), 0) AS price_change_share
FROM s WHERE host_id IS NOT NULL GROUP BY host_id
