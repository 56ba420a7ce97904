WITH priced AS (SELECT * FROM fact WHERE has_availability = 't' AND price_per_night IS NOT NULL),
q AS (
  SELECT lga_name, month_year,
    quantile_cont(CAST(price_per_night AS DOUBLE), 0.25) AS q1, quantile_cont(CAST(price_per_night AS DOUBLE), 0.75) AS q3
  FROM priced GROUP BY ALL
)
SELECT p.listing_id, p.month_year, p.lga_name, p.price_per_night, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper
FROM priced p JOIN q USING (lga_name, month_year)
WHERE CAST(p.price_per_night AS DOUBLE) < q1 - 1.5 * (q3 - q1) OR CAST(p.price_per_night AS DOUBLE) > q3 + 1.5 * (q3 - q1)
