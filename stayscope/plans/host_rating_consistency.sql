WITH monthly AS (
  SELECT host_id, month_year, CAST(sum(review_scores_rating) AS DOUBLE) / count(review_scores_rating) AS rating
  FROM listing_months WHERE host_id IS NOT NULL AND review_scores_rating IS NOT NULL GROUP BY ALL
)
SELECT host_id, count(*) AS rated_months, avg(rating) AS avg_monthly_rating, min(rating) AS lowest_monthly_rating,
  max(rating) AS highest_monthly_rating, CASE WHEN count(*) >= 2 THEN stddev_samp(rating) END AS rating_stddev
FROM monthly GROUP BY host_id
