"""Audit, clean and model a marketplace's order data on Spark, to predict late deliveries."""

__version__ = "0.1.0"
