"""Electricity meter analytics on Spark: from raw CSV files to aggregates, alerts and forecasts."""

__version__ = "0.1.0"
