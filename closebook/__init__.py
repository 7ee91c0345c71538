"""Spark jobs for month-end finance reports, reconciliations and streaming aggregates for a service marketplace."""

__version__ = "0.1.0"
