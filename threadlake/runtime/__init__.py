"""Spark runtime utilities: session configuration, shared scratch storage and size estimation."""
