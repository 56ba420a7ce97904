SELECT lga_name, month_year, count(*) AS priced_rows,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.10) AS p10,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.25) AS p25,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.50) AS p50,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.75) AS p75,
  quantile_cont(CAST(price_per_night AS DOUBLE), 0.90) AS p90
FROM fact WHERE has_availability = 't' AND price_per_night IS NOT NULL GROUP BY ALL
