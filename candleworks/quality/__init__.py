"""Data quality checks. Each check returns its violations; a suite counts and stores the failures."""
