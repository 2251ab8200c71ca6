"""Analytics and alerting for HTTP request logs on Apache Spark."""

__version__ = "0.1.0"
