WITH pres AS (SELECT DISTINCT lga_name, listing_id, month_year FROM fact),
bounds AS (SELECT min(month_year) + INTERVAL 1 MONTH AS lo, max(month_year) AS hi FROM staged),
marks AS (
  SELECT lga_name, listing_id, month_year, true AS now, false AS before FROM pres
  UNION ALL
  SELECT lga_name, listing_id, CAST(month_year + INTERVAL 1 MONTH AS DATE), false, true FROM pres
),
folded AS (
  SELECT lga_name, month_year, listing_id, bool_or(now) AS now, bool_or(before) AS before
  FROM marks, bounds WHERE month_year BETWEEN lo AND hi GROUP BY ALL
)
SELECT lga_name, month_year,
  count(*) FILTER (WHERE now AND NOT before) AS new_listings,
  count(*) FILTER (WHERE now AND before) AS continuing,
  count(*) FILTER (WHERE NOT now AND before) AS dropped
FROM folded GROUP BY ALL
