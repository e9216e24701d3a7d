"""Unique-visitor analytics over web access logs, as PySpark batch and streaming jobs."""

__version__ = "0.1.0"
