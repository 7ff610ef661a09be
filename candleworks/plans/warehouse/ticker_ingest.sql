SELECT * FROM {{ticker_entries}}
