WITH occ AS (
  SELECT lga_name, month_year,
    CAST(COALESCE(sum(booked_nights) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL), 0) AS DOUBLE)
      / NULLIF(30 * count(*) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL), 0) AS occupancy_rate
  FROM fact GROUP BY lga_name, month_year
)
SELECT month_year, CAST(rank AS INTEGER) AS rank, lga_name, occupancy_rate FROM (
  SELECT *, row_number() OVER (PARTITION BY month_year ORDER BY occupancy_rate DESC, lga_name ASC) AS rank
  FROM occ WHERE occupancy_rate IS NOT NULL
) WHERE rank <= 5
