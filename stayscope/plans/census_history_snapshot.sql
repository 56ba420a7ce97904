SELECT *, sha256(CAST(lga_code AS VARCHAR) || '|' || '2021-05-01 00:00:00.000000') AS scd_id,
  TIMESTAMP '2021-05-01 00:00:00' AS updated_at, TIMESTAMP '2021-05-01 00:00:00' AS valid_from,
  CAST(NULL AS TIMESTAMP) AS valid_to
FROM stg_census
