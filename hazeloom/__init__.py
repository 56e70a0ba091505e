"""Loading, analysis and forecasting of air-quality station data on Apache Spark."""

__version__ = "0.1.0"
