WITH st AS (
  SELECT host_id, month_year,
    CASE WHEN bool_or(host_is_superhost IS NOT DISTINCT FROM 't') THEN 't'
         WHEN bool_or(host_is_superhost IS NOT DISTINCT FROM 'f') THEN 'f' END AS status
  FROM listing_months WHERE host_id IS NOT NULL GROUP BY ALL
), seq AS (
  SELECT *, lag(status) OVER (PARTITION BY host_id ORDER BY month_year) AS old_status FROM st WHERE status IS NOT NULL
)
SELECT host_id, month_year, old_status, status AS new_status FROM seq WHERE old_status IS NOT NULL AND old_status <> status
