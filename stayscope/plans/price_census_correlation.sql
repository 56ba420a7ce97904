WITH points AS (
  SELECT lga_name, CAST(sum(price_per_night) AS DOUBLE) / NULLIF(count(price_per_night), 0) AS x,
    CAST(max(total_population) AS DOUBLE) AS total_population,
    CAST(max(median_household_income) AS DOUBLE) AS median_household_income,
    CAST(max(pop_age_25_34) AS DOUBLE) AS pop_age_25_34
  FROM fact GROUP BY lga_name
), long AS (
  SELECT 'total_population' AS measure, x, total_population AS y FROM points
  UNION ALL SELECT 'median_household_income', x, median_household_income FROM points
  UNION ALL SELECT 'pop_age_25_34', x, pop_age_25_34 FROM points
), stats AS (
  SELECT measure, count(*) AS n_areas, covar_samp(x, y) AS cov, stddev_samp(x) AS sx, stddev_samp(y) AS sy
  FROM long WHERE x IS NOT NULL AND y IS NOT NULL GROUP BY measure
)
SELECT m.measure, CAST(COALESCE(n_areas, 0) AS BIGINT) AS n_areas,
  CASE WHEN n_areas >= 2 AND sx > 0 AND sy > 0 THEN cov / (sx * sy) END AS correlation
FROM (VALUES ('total_population'), ('median_household_income'), ('pop_age_25_34')) m(measure)
LEFT JOIN stats USING (measure)
