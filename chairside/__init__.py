"""Client retention, revenue and scheduling analytics for salon chains, on Apache Spark."""

__version__ = "0.1.0"
