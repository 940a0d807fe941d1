"""Sentiment analytics for social posts, from broker records to dashboard tables, on Spark."""

__version__ = "0.1.0"
