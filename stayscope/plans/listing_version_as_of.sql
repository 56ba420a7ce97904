WITH lm AS (
  SELECT *, lag(month_year) OVER w AS _pm, lag(price_per_night) OVER w AS _pp,
    lag(review_scores_rating) OVER w AS _pr, lag(room_type) OVER w AS _pt
  FROM listing_months WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)
), h AS (
  SELECT listing_id, CAST(month_year AS TIMESTAMP) AS valid_from,
    lead(CAST(month_year AS TIMESTAMP)) OVER (PARTITION BY listing_id ORDER BY month_year) AS valid_to,
    price_per_night, review_scores_rating, room_type
  FROM lm
  WHERE _pm IS NULL OR _pp IS DISTINCT FROM price_per_night OR _pr IS DISTINCT FROM review_scores_rating OR _pt IS DISTINCT FROM room_type
)
SELECT * FROM h WHERE valid_from <= TIMESTAMP '2020-10-01 00:00:00' AND (valid_to IS NULL OR TIMESTAMP '2020-10-01 00:00:00' < valid_to)
