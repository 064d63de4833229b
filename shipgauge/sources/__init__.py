"""Input tables, their schemas, and storage for job output tables."""
