"""Spark pipelines to ingest, clean, label, model and report on bank branch reviews."""

__version__ = "0.1.0"
