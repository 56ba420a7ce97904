WITH occ AS (
  SELECT property_type, month_year,
    count(*) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL) AS known_active,
    CAST(COALESCE(sum(booked_nights) FILTER (WHERE has_availability = 't' AND availability_30 IS NOT NULL), 0) AS BIGINT) AS booked_nights
  FROM fact GROUP BY ALL
), r AS (SELECT *, CAST(booked_nights AS DOUBLE) / NULLIF(30 * known_active, 0) AS occupancy_rate FROM occ)
SELECT m.*, m.occupancy_rate - p.occupancy_rate AS occupancy_change
FROM r m LEFT JOIN r p ON p.property_type IS NOT DISTINCT FROM m.property_type AND p.month_year = m.month_year - INTERVAL 1 MONTH
