"""Batch and streaming analytics for the event feeds of an online shop, built on PySpark."""

__version__ = "0.1.0"
