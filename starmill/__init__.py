"""Starmill: analytics and baseline recommenders for user-item star ratings, on Apache Spark."""

__version__ = "0.1.0"
