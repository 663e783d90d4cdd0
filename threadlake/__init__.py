"""Spark jobs that transform a chat workspace export into clean tables, charts and networks."""

__version__ = "0.1.0"
