"""Procurement analytics on Spark: load, reconcile and explain supplier invoices."""

__version__ = "0.1.0"
