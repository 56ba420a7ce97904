SELECT listing_id, month_year, scraped_date, COALESCE(host_is_superhost, 'f') AS host_is_superhost,
  COALESCE(number_of_reviews, 0) AS number_of_reviews, price_per_night, review_scores_rating
FROM staged
