SELECT lga_name, month_year, room_type, rows, CAST(rows AS DOUBLE) / sum(rows) OVER (PARTITION BY lga_name, month_year) AS share
FROM (SELECT lga_name, month_year, room_type, count(*) AS rows FROM fact GROUP BY ALL)
