"""Market candle warehousing, analytics and data-quality checks on Spark."""

__version__ = "0.1.0"
