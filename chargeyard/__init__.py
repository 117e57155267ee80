"""Demand analytics for electric-vehicle charging networks, written as Spark jobs."""

__version__ = "0.1.0"
