WITH d AS (SELECT DISTINCT * FROM listing_scrapes),
per_listing AS (SELECT SOURCE_FILE, LISTING_ID, count(*) AS d FROM d GROUP BY ALL),
totals AS (SELECT SOURCE_FILE, count(*) AS rows FROM listing_scrapes GROUP BY ALL)
SELECT t.SOURCE_FILE AS source_file, t.rows, t.rows - sum(p.d) AS exact_repeats,
  count(*) FILTER (WHERE p.d >= 2 AND p.LISTING_ID IS NOT NULL) AS rescraped_listings
FROM totals t JOIN per_listing p USING (SOURCE_FILE) GROUP BY t.SOURCE_FILE, t.rows
