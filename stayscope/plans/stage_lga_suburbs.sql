SELECT * FROM stg_suburbs
