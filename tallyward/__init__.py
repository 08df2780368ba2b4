"""Tallyward: a Spark warehouse and analytics library for routine health facility reports."""

__version__ = "0.1.0"
