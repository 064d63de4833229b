"""Ranked datasets for dashboards and text for written summaries."""
