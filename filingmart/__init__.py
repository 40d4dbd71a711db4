"""A PySpark warehouse for monthly motor, life and non-life insurance statistics."""

__version__ = "0.1.0"
