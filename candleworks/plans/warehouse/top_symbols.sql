SELECT * FROM {{top_pairs}}
