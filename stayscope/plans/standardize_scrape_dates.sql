SELECT DISTINCT SCRAPED_DATE AS raw_text,
  COALESCE(
    CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d') AS DATE) END,
    CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d %H:%M:%S') AS DATE) END,
    CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(SCRAPED_DATE, '%d/%m/%Y') AS DATE) END
  ) AS scraped_date
FROM listing_scrapes WHERE SCRAPED_DATE IS NOT NULL
