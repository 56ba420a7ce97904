SELECT * FROM stg_census
