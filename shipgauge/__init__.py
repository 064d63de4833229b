"""Analytics for the commits, pull requests and issues of code repositories, on Apache Spark."""

__version__ = "0.1.0"
