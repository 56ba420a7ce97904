SELECT lga_name, month_year,
  CASE WHEN price_per_night < 100 THEN '0-99' WHEN price_per_night < 200 THEN '100-199'
       WHEN price_per_night < 400 THEN '200-399' WHEN price_per_night < 800 THEN '400-799' ELSE '800+' END AS band,
  count(*) AS rows
FROM fact WHERE has_availability = 't' AND price_per_night IS NOT NULL GROUP BY ALL
