"""Spark jobs that load raw prediction-market data into queryable history tables."""

__version__ = "0.1.0"
