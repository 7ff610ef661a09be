"""General-purpose transformations that take DataFrames and return a DataFrame."""
