WITH c AS (
  SELECT TRY_CAST(LGA_CODE AS INTEGER) AS lga_code, LGA_NAME AS lga_name, true AS in_codes, false AS in_g01, false AS in_g02 FROM lga_codes
  UNION ALL SELECT TRY_CAST(replace(LGA_CODE_2016, 'LGA', '') AS INTEGER), NULL, false, true, false FROM census_g01
  UNION ALL SELECT TRY_CAST(replace(LGA_CODE_2016, 'LGA', '') AS INTEGER), NULL, false, false, true FROM census_g02
)
SELECT lga_code, min(lga_name) AS lga_name, bool_or(in_codes) AS in_codes, bool_or(in_g01) AS in_g01, bool_or(in_g02) AS in_g02
FROM c WHERE lga_code IS NOT NULL GROUP BY lga_code
HAVING NOT (bool_or(in_codes) AND bool_or(in_g01) AND bool_or(in_g02))
