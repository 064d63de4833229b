"""Incremental batch jobs that update stored tables without a full reload."""
