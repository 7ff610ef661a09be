SELECT * EXCLUDE (batch_id), 1 AS row_num FROM {{latest_versions}}
