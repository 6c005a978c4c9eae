"""Parse, profile, classify and monitor logcat-style device logs with Apache Spark."""

__version__ = "0.1.0"
