WITH r AS (
  SELECT CAST(try_strptime(regexp_extract(_base, '^(\d{2})_(\d{4})', 2) || '-' || regexp_extract(_base, '^(\d{2})_(\d{4})', 1) || '-01', '%Y-%m-%d') AS DATE) AS month_year,
    LISTING_ID, INGESTED_AT
  FROM raw
), f AS (SELECT month_year, min(INGESTED_AT) AS first_at, max(INGESTED_AT) AS last_at FROM r GROUP BY ALL),
flag AS (SELECT r.*, r.INGESTED_AT > f.first_at AS late FROM r JOIN f USING (month_year)),
pl AS (SELECT month_year, LISTING_ID, count(*) AS n, count(*) FILTER (WHERE late) AS late_n, bool_and(late) AS all_late FROM flag GROUP BY ALL)
SELECT pl.month_year, sum(n) AS rows, sum(late_n) AS late_rows,
  count(*) FILTER (WHERE all_late AND LISTING_ID IS NOT NULL) AS late_only_listings,
  CAST(floor(epoch(any_value(f.last_at)) / 86400 - epoch(CAST(pl.month_year + INTERVAL 1 MONTH AS TIMESTAMP)) / 86400) AS INTEGER) AS last_arrival_days
FROM pl JOIN f USING (month_year) GROUP BY pl.month_year
