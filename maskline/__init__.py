"""Maskline uses Spark to turn raw person records into masked, analysis-ready tables and reports."""

__version__ = "0.1.0"
