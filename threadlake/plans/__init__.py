"""Batch jobs that read a source, apply operators, and write or register the results."""
