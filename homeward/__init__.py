"""Shelter analytics on Spark: from raw stay records to a warehouse, reports and adoption forecasts."""

__version__ = "0.1.0"
