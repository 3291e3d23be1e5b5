"""A retail sales warehouse on Spark: staging, star schema, data marts, data quality checks and reports."""

__version__ = "0.1.0"
