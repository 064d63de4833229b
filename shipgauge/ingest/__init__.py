"""Ingest landed API responses into flat raw tables."""
