-- Shared definitions for the reference SQL of the listing reports (DuckDB).
-- Tables are views named after the landed tables; each block states in SQL
-- what the matching DataFrame function computes.
raw AS (
  SELECT *,
    regexp_extract(SOURCE_FILE, '([^/]*)$', 1) AS _base
  FROM listing_scrapes
),
tok AS (
  SELECT * REPLACE (
    CASE WHEN SCRAPED_DATE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE SCRAPED_DATE END AS SCRAPED_DATE,
    CASE WHEN HOST_NAME IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE HOST_NAME END AS HOST_NAME,
    CASE WHEN HOST_IS_SUPERHOST IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE HOST_IS_SUPERHOST END AS HOST_IS_SUPERHOST,
    CASE WHEN LISTING_NEIGHBOURHOOD IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE LISTING_NEIGHBOURHOOD END AS LISTING_NEIGHBOURHOOD,
    CASE WHEN PROPERTY_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE PROPERTY_TYPE END AS PROPERTY_TYPE,
    CASE WHEN ROOM_TYPE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ROOM_TYPE END AS ROOM_TYPE,
    CASE WHEN ACCOMMODATES IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE ACCOMMODATES END AS ACCOMMODATES,
    CASE WHEN PRICE IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE PRICE END AS PRICE,
    CASE WHEN HAS_AVAILABILITY IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE HAS_AVAILABILITY END AS HAS_AVAILABILITY,
    CASE WHEN AVAILABILITY_30 IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE AVAILABILITY_30 END AS AVAILABILITY_30,
    CASE WHEN NUMBER_OF_REVIEWS IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE NUMBER_OF_REVIEWS END AS NUMBER_OF_REVIEWS,
    CASE WHEN REVIEW_SCORES_RATING IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN NULL ELSE REVIEW_SCORES_RATING END AS REVIEW_SCORES_RATING
  )
  FROM raw
),
staged AS (
  SELECT
    CAST(LISTING_ID AS BIGINT) AS listing_id,
    CAST(try_strptime(regexp_extract(_base, '^(\d{2})_(\d{4})', 2) || '-' || regexp_extract(_base, '^(\d{2})_(\d{4})', 1) || '-01', '%Y-%m-%d') AS DATE) AS month_year,
    COALESCE(
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d') AS DATE) END,
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN CAST(try_strptime(SCRAPED_DATE, '%Y-%m-%d %H:%M:%S') AS DATE) END,
      CASE WHEN regexp_full_match(SCRAPED_DATE, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(SCRAPED_DATE, '%d/%m/%Y') AS DATE) END
    ) AS scraped_date,
    CAST(HOST_ID AS BIGINT) AS host_id,
    HOST_NAME AS host_name,
    HOST_IS_SUPERHOST AS host_is_superhost,
    lower(trim(LISTING_NEIGHBOURHOOD, ' ')) AS suburb_name,
    PROPERTY_TYPE AS property_type,
    ROOM_TYPE AS room_type,
    CASE WHEN TRY_CAST(ACCOMMODATES AS DECIMAL(38,10)) = floor(TRY_CAST(ACCOMMODATES AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(ACCOMMODATES AS DECIMAL(38,10)) AS INTEGER) END AS accommodates,
    TRY_CAST(replace(replace(PRICE, '$', ''), ',', '') AS DECIMAL(18,2)) AS price_per_night,
    HAS_AVAILABILITY AS has_availability,
    CASE WHEN TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10)) = floor(TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(AVAILABILITY_30 AS DECIMAL(38,10)) AS INTEGER) END AS availability_30,
    CASE WHEN TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10)) = floor(TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10))) THEN TRY_CAST(TRY_CAST(NUMBER_OF_REVIEWS AS DECIMAL(38,10)) AS INTEGER) END AS number_of_reviews,
    TRY_CAST(REVIEW_SCORES_RATING AS DECIMAL(18,2)) AS review_scores_rating
  FROM tok
),
listing_months AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY listing_id, month_year
      ORDER BY scraped_date DESC NULLS LAST, price_per_night DESC NULLS LAST, has_availability DESC NULLS LAST,
        availability_30 DESC NULLS LAST, number_of_reviews DESC NULLS LAST, scraped_date DESC NULLS LAST,
        host_id DESC NULLS LAST, host_name DESC NULLS LAST, host_is_superhost DESC NULLS LAST,
        suburb_name DESC NULLS LAST, property_type DESC NULLS LAST, room_type DESC NULLS LAST,
        accommodates DESC NULLS LAST, review_scores_rating DESC NULLS LAST) AS _rn
    FROM staged
  ) WHERE _rn = 1
),
revenue AS (
  SELECT *,
    CAST(CASE WHEN has_availability = 't' THEN 30 - availability_30 ELSE 0 END AS INTEGER) AS booked_nights,
    CAST(CASE WHEN has_availability = 't' THEN (30 - availability_30) * price_per_night ELSE 0 END AS DECIMAL(38,2)) AS estimated_revenue
  FROM listing_months
),
stg_suburbs AS (
  SELECT lower(trim(LGA_NAME, ' ')) AS lga_name, lower(trim(SUBURB_NAME, ' ')) AS suburb_name FROM lga_suburbs
),
stg_codes AS (
  SELECT TRY_CAST(LGA_CODE AS INTEGER) AS lga_code, LGA_NAME AS lga_name FROM lga_codes
),
stg_census AS (
  SELECT
    TRY_CAST(replace(g1.LGA_CODE_2016, 'LGA', '') AS INTEGER) AS lga_code,
    g1.TOT_P_P AS total_population, g1.AGE_25_34_YR_P AS pop_age_25_34, g1.AGE_35_44_YR_P AS pop_age_35_44,
    g1.HIGH_YR_SCHL_COMP_YR_12_EQ_P AS high_school_graduates,
    g2.MEDIAN_AGE_PERSONS AS median_age, g2.MEDIAN_TOT_HHD_INC_WEEKLY AS median_household_income,
    g2.MEDIAN_RENT_WEEKLY AS median_rent_weekly, CAST(g2.AVERAGE_HOUSEHOLD_SIZE AS DOUBLE) AS avg_household_size
  FROM census_g01 g1
  JOIN census_g02 g2
    ON TRY_CAST(replace(g1.LGA_CODE_2016, 'LGA', '') AS INTEGER) = TRY_CAST(replace(g2.LGA_CODE_2016, 'LGA', '') AS INTEGER)
),
profile AS (
  SELECT c.lga_code, c.lga_name, s.total_population, s.median_household_income, s.pop_age_25_34,
    s.pop_age_35_44, s.avg_household_size
  FROM stg_codes c LEFT JOIN stg_census s ON c.lga_code = s.lga_code
),
fact AS (
  SELECT r.*, m.lga_name, p.lga_code, p.total_population, p.median_household_income, p.pop_age_25_34
  FROM revenue r
  JOIN stg_suburbs m ON r.suburb_name = m.suburb_name
  JOIN profile p ON lower(trim(p.lga_name, ' ')) = m.lga_name
)
