SELECT column_name, null_rows, total_rows FROM (
UNPIVOT (
  SELECT count(*) AS total_rows,
    count(*) FILTER (WHERE listing_id IS NULL) AS listing_id,
    count(*) FILTER (WHERE month_year IS NULL) AS month_year,
    count(*) FILTER (WHERE scraped_date IS NULL) AS scraped_date,
    count(*) FILTER (WHERE host_id IS NULL) AS host_id,
    count(*) FILTER (WHERE host_name IS NULL) AS host_name,
    count(*) FILTER (WHERE host_is_superhost IS NULL) AS host_is_superhost,
    count(*) FILTER (WHERE suburb_name IS NULL) AS suburb_name,
    count(*) FILTER (WHERE property_type IS NULL) AS property_type,
    count(*) FILTER (WHERE room_type IS NULL) AS room_type,
    count(*) FILTER (WHERE accommodates IS NULL) AS accommodates,
    count(*) FILTER (WHERE price_per_night IS NULL) AS price_per_night,
    count(*) FILTER (WHERE has_availability IS NULL) AS has_availability,
    count(*) FILTER (WHERE availability_30 IS NULL) AS availability_30,
    count(*) FILTER (WHERE number_of_reviews IS NULL) AS number_of_reviews,
    count(*) FILTER (WHERE review_scores_rating IS NULL) AS review_scores_rating
  FROM staged
) ON COLUMNS(* EXCLUDE (total_rows)) INTO NAME column_name VALUE null_rows
)
