"""A movie-rating warehouse on Spark: ingestion, star schema, rankings and analytics."""

__version__ = "0.1.0"
