SELECT 'suburb' AS level, lga_name, suburb_name, count(DISTINCT listing_id) AS listings,
  CAST(sum(price_per_night) AS DOUBLE) / NULLIF(count(price_per_night), 0) AS avg_price,
  max(total_population) AS total_population, max(median_household_income) AS median_household_income,
  max(pop_age_25_34) AS pop_age_25_34
FROM fact GROUP BY lga_name, suburb_name
UNION ALL
SELECT 'lga', lga_name, NULL, count(DISTINCT listing_id),
  CAST(sum(price_per_night) AS DOUBLE) / NULLIF(count(price_per_night), 0),
  max(total_population), max(median_household_income), max(pop_age_25_34)
FROM fact GROUP BY lga_name
