SELECT * FROM stg_codes
