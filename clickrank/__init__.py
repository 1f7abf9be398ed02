"""Click prediction and audience selection over advertising impression logs, on Apache Spark."""

__version__ = "0.1.0"
