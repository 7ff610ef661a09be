"""Reports and models built on current candles (one row per symbol and day)."""
