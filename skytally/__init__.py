"""Skytally: collect, replicate, store and analyse weather observations with PySpark."""

__version__ = "0.1.0"
