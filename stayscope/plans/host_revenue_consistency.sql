WITH hm AS (
  SELECT host_id, month_year, COALESCE(sum(estimated_revenue), 0) AS revenue,
    bool_or(host_is_superhost IS NOT DISTINCT FROM 't') AS superhost,
    count(DISTINCT listing_id) > 1 AS multi
  FROM revenue WHERE host_id IS NOT NULL GROUP BY host_id, month_year
)
SELECT superhost, multi, count(*) AS host_months,
  CAST(sum(revenue) AS DOUBLE) / count(*) AS mean_revenue,
  CASE WHEN count(*) >= 2 THEN stddev_samp(CAST(revenue AS DOUBLE)) END AS stddev_revenue,
  CASE WHEN sum(revenue) <> 0 AND count(*) >= 2 THEN stddev_samp(CAST(revenue AS DOUBLE)) / (CAST(sum(revenue) AS DOUBLE) / count(*)) END AS cv
FROM hm GROUP BY superhost, multi
