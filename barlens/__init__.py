"""Price-bar analytics on Spark: ingestion, indicators, levels, sentiment, models and risk rules."""

__version__ = "0.2.0"
