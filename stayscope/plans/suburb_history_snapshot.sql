SELECT suburb_name, any_value(lga_name) AS lga_name,
  sha256(suburb_name || '|' || '2021-05-01 00:00:00.000000') AS scd_id,
  TIMESTAMP '2021-05-01 00:00:00' AS updated_at, TIMESTAMP '2021-05-01 00:00:00' AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to
FROM stg_suburbs WHERE suburb_name IS NOT NULL GROUP BY suburb_name
HAVING count(DISTINCT lga_name) + max(CASE WHEN lga_name IS NULL THEN 1 ELSE 0 END) = 1
