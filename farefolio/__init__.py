"""Taxi trip analytics and word statistics on Apache Spark."""

__version__ = "0.1.0"
