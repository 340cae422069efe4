"""Incremental retail lakehouse on PySpark: loads, audits, marts, reports and streams."""

__version__ = "0.1.0"
