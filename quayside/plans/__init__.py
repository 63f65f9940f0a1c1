"""Batch jobs: each reads a feed, validates it and publishes files or tables."""
