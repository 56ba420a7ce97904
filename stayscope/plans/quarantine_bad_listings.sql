WITH t AS (
  SELECT LISTING_ID, SOURCE_FILE, PRICE, SCRAPED_DATE, ACCOMMODATES, AVAILABILITY_30, NUMBER_OF_REVIEWS, REVIEW_SCORES_RATING,
    LISTING_NEIGHBOURHOOD,
    list_value('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') AS tokens
  FROM listing_scrapes
), v AS (
  SELECT *,
    TRY_CAST(replace(replace(PRICE, '$', ''), ',', '') AS DECIMAL(18,2)) AS price_value,
    COALESCE(
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(SCRAPED_DATE, '%d/%m/%Y') AS DATE) END
    ) AS scraped,
    CASE WHEN TRY_CAST(ACCOMMODATES AS DECIMAL(38,10)) = floor(TRY_CAST(ACCOMMODATES AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(ACCOMMODATES AS DECIMAL(38,10)) AS INTEGER) END AS acc,
    CASE WHEN TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10)) = floor(TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10)) AS INTEGER) END AS avail,
    CASE WHEN TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10)) = floor(TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10)) AS INTEGER) END AS reviews,
    TRY_CAST(REVIEW_SCORES_RATING AS DECIMAL(18,2)) AS rating,
    lower(trim(CASE WHEN list_contains(tokens, LISTING_NEIGHBOURHOOD) THEN NULL ELSE LISTING_NEIGHBOURHOOD END, ' ')) AS suburb
  FROM t
), r AS (
  SELECT *, list_filter([
      CASE WHEN SCRAPED_DATE IS NOT NULL AND NOT list_contains(tokens, SCRAPED_DATE) AND scraped IS NULL THEN 'bad_date' END,
      CASE WHEN (ACCOMMODATES IS NOT NULL AND NOT list_contains(tokens, ACCOMMODATES) AND acc IS NULL)
             OR (AVAILABILITY_30 IS NOT NULL AND NOT list_contains(tokens, AVAILABILITY_30) AND avail IS NULL)
             OR (NUMBER_OF_REVIEWS IS NOT NULL AND NOT list_contains(tokens, NUMBER_OF_REVIEWS) AND reviews IS NULL)
             OR (REVIEW_SCORES_RATING IS NOT NULL AND NOT list_contains(tokens, REVIEW_SCORES_RATING) AND rating IS NULL)
           THEN 'bad_number' END,
      CASE WHEN price_value IS NULL AND NOT (PRICE IS NULL OR list_contains(tokens, PRICE) OR replace(replace(PRICE, '$', ''), ',', '') = '') THEN 'bad_price' END,
      CASE WHEN price_value IS NULL AND (PRICE IS NULL OR list_contains(tokens, PRICE) OR replace(replace(PRICE, '$', ''), ',', '') = '') THEN 'missing_price' END,
      CASE WHEN suburb IS NULL OR NOT EXISTS (SELECT 1 FROM stg_suburbs s WHERE s.suburb_name = suburb) THEN 'unmapped_suburb' END
    ], lambda x: x IS NOT NULL) AS reasons
  FROM v
)
SELECT CAST(LISTING_ID AS BIGINT) AS listing_id, SOURCE_FILE AS source_file, PRICE AS price_text, SCRAPED_DATE AS date_text, reasons
FROM r WHERE len(reasons) > 0
