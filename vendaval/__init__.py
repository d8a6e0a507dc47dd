"""Vendaval turns messy sales exports into reconciled analytics on Apache Spark."""

__version__ = "0.1.0"
