WITH lm AS (
  SELECT *, lag(month_year) OVER w AS _pm, lag(price_per_night) OVER w AS _pp,
    lag(review_scores_rating) OVER w AS _pr, lag(room_type) OVER w AS _pt
  FROM listing_months WINDOW w AS (PARTITION BY listing_id ORDER BY month_year)
), h AS (
  SELECT listing_id, CAST(month_year AS TIMESTAMP) AS valid_from, price_per_night FROM lm
  WHERE _pm IS NULL OR _pp IS DISTINCT FROM price_per_night OR _pr IS DISTINCT FROM review_scores_rating OR _pt IS DISTINCT FROM room_type
), c AS (
  SELECT *, lag(valid_from) OVER v AS _pv, lag(price_per_night) OVER v AS old_price FROM h
  WINDOW v AS (PARTITION BY listing_id ORDER BY valid_from)
)
SELECT listing_id, valid_from AS changed_at, old_price, price_per_night AS new_price,
  CAST(price_per_night - old_price AS DECIMAL(19,2)) AS price_diff
FROM c WHERE _pv IS NOT NULL AND old_price IS DISTINCT FROM price_per_night
