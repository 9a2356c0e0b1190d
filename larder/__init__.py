"""Larder: a bronze, silver and gold lakehouse for grocery orders, built on PySpark."""

__version__ = "0.2.0"
