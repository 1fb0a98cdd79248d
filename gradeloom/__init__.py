"""Reshape a university's grades warehouse into wide tables and JSON documents with Spark."""

__version__ = "0.1.0"
