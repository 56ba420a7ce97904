SELECT * EXCLUDE (_rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY listing_id
    ORDER BY month_year DESC NULLS LAST, scraped_date DESC NULLS LAST, price_per_night DESC NULLS LAST,
      has_availability DESC NULLS LAST, availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST,
      host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_is_superhost DESC NULLS LAST,
      suburb_name DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
      accommodates DESC NULLS LAST, review_scores_rating DESC NULLS LAST) AS _rn
  FROM staged
) WHERE _rn = 1
