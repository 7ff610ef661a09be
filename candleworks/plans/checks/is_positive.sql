SELECT * FROM {{landed_measures}} WHERE value < 0
