"""rollbook: Spark-native rental and billing cross-tab reports, their checks, file readers and streams."""

__version__ = "0.1.0"
