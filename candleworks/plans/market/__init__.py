"""Market analytics queries: dashboard, rankings, price history and machine learning models."""
