SELECT listing_id, min(month_year) AS first_month, max(month_year) AS last_month, CAST(count(*) AS INTEGER) AS months_present,
  CAST(datediff('month', min(month_year), max(month_year)) + 1 - count(*) AS INTEGER) AS months_missing
FROM listing_months GROUP BY listing_id
