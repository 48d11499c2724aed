"""Spark pipelines for taxi trips: ingestion, a star schema, daily reports, streaming and audits."""

__version__ = "0.1.0"
