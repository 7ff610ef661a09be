SELECT * FROM {{ingested_rows}}
