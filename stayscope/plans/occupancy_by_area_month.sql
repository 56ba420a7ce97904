SELECT lga_name, month_year, known_active, booked_nights,
  CAST(booked_nights AS DOUBLE) / NULLIF(30 * known_active, 0) AS occupancy_rate
FROM (
  SELECT lga_name, month_year,
    count(*) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL) AS known_active,
    CAST(COALESCE(sum(booked_nights) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL), 0) AS BIGINT) AS booked_nights
  FROM fact GROUP BY lga_name, month_year
)
