SELECT suburb_name, list_sort(list_distinct(list(lga_name))) AS lga_names, count(*) AS map_rows
FROM stg_suburbs WHERE suburb_name IS NOT NULL GROUP BY suburb_name
HAVING count(DISTINCT lga_name) >= 2
