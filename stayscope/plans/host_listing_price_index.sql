WITH RECURSIVE priced AS (
  SELECT host_id, month_year, listing_id, CAST(price_per_night AS DOUBLE) AS price
  FROM listing_months WHERE host_id IS NOT NULL AND price_per_night > 0
), months AS (
  SELECT host_id, month_year, count(*) AS listings, avg(price) AS avg_price,
    row_number() OVER (PARTITION BY host_id ORDER BY month_year) AS n
  FROM priced GROUP BY host_id, month_year
), shared AS (
  SELECT m.host_id, m.n, count(*) AS matched, sum(now.price) / sum(before.price) AS ratio
  FROM months m
  JOIN months p ON p.host_id = m.host_id AND p.n = m.n - 1
  JOIN priced now ON now.host_id = m.host_id AND now.month_year = m.month_year
  JOIN priced before ON before.host_id = p.host_id AND before.month_year = p.month_year AND before.listing_id = now.listing_id
  GROUP BY m.host_id, m.n
), chain AS (
  SELECT host_id, n, month_year, listings, CAST(0 AS BIGINT) AS matched, month_year AS chain_start,
    CAST(100 AS DOUBLE) AS price_index, avg_price, avg_price AS start_price
  FROM months WHERE n = 1
  UNION ALL
  SELECT m.host_id, m.n, m.month_year, m.listings, coalesce(s.matched, 0),
    CASE WHEN s.matched > 0 THEN c.chain_start ELSE m.month_year END,
    CASE WHEN s.matched > 0 THEN c.price_index * s.ratio ELSE 100 END,
    m.avg_price, CASE WHEN s.matched > 0 THEN c.start_price ELSE m.avg_price END
  FROM chain c JOIN months m ON m.host_id = c.host_id AND m.n = c.n + 1
  LEFT JOIN shared s ON s.host_id = m.host_id AND s.n = m.n
)
SELECT host_id, month_year, listings, matched AS matched_listings, chain_start, price_index, avg_price,
  100 * avg_price / start_price AS avg_price_index
FROM chain
