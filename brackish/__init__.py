"""Coastal water-quality curation, reporting and analysis on Apache Spark."""

__version__ = "0.1.0"
