WITH pairs AS (
  SELECT host_id, CAST(price_per_night AS DOUBLE) AS price,
    CAST(lag(price_per_night) OVER (PARTITION BY listing_id ORDER BY month_year) AS DOUBLE) AS prev
  FROM listing_months
)
SELECT host_id, count(*) AS compared, count(*) FILTER (WHERE price <> prev) AS price_changes,
  avg(CASE WHEN prev > 0 THEN abs(price - prev) / prev * 100 END) AS avg_abs_change_pct,
  max(CASE WHEN prev > 0 THEN abs(price - prev) / prev * 100 END) AS max_abs_change_pct
FROM pairs WHERE host_id IS NOT NULL AND price IS NOT NULL AND prev IS NOT NULL GROUP BY host_id
