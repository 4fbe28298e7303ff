"""Train, evaluate, explain and blend binary classifiers on large tables with PySpark."""

__version__ = "0.1.0"
