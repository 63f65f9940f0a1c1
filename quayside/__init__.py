"""Ingest sensor CSV, JSON and XML feeds, clean them, and load them into keyed warehouse tables on Spark."""

__version__ = "0.1.0"
