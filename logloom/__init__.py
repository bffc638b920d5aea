"""Web server access logs on Spark: parse, audit, store, stream and report."""

__version__ = "0.1.0"
