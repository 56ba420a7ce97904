WITH monthly AS (
  SELECT lga_name, month_year, count(review_scores_rating) AS rated_rows,
    CAST(sum(review_scores_rating) AS DOUBLE) / NULLIF(count(review_scores_rating), 0) AS avg_rating
  FROM fact GROUP BY ALL
)
SELECT m.*, m.avg_rating - p.avg_rating AS rating_change
FROM monthly m LEFT JOIN monthly p ON p.lga_name = m.lga_name AND p.month_year = m.month_year - INTERVAL 1 MONTH
