"""Read-only reports on the feeds, the loads and the loaded tables."""
