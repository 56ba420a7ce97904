WITH p AS (SELECT month_year, host_id, count(DISTINCT listing_id) AS n FROM listing_months WHERE host_id IS NOT NULL GROUP BY ALL),
d AS (SELECT month_year, count(DISTINCT listing_id) AS listings FROM listing_months WHERE host_id IS NOT NULL GROUP BY ALL)
SELECT p.month_year, count(*) AS hosts, count(*) FILTER (WHERE n = 1) AS single_hosts, count(*) FILTER (WHERE n > 1) AS multi_hosts,
  d.listings, CAST(COALESCE(sum(n) FILTER (WHERE n > 1), 0) AS DOUBLE) / d.listings AS multi_share
FROM p JOIN d USING (month_year) GROUP BY p.month_year, d.listings
