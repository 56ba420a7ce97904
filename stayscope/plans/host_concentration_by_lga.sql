WITH per_host AS (
  SELECT lga_name, month_year, host_id, count(DISTINCT listing_id) AS n FROM fact WHERE host_id IS NOT NULL GROUP BY ALL
), d AS (
  SELECT lga_name, month_year, count(DISTINCT listing_id) AS listings FROM fact WHERE host_id IS NOT NULL GROUP BY ALL
)
SELECT p.lga_name, p.month_year, d.listings, count(*) AS hosts,
  CAST(max(n) AS DOUBLE) / sum(n) AS top_host_share,
  sum(CAST(n AS DOUBLE) * n) / (CAST(sum(n) AS DOUBLE) * sum(n)) AS hhi
FROM per_host p JOIN d USING (lga_name, month_year) GROUP BY p.lga_name, p.month_year, d.listings
