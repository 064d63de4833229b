"""Column expressions shared by all jobs; none depends on the session time zone."""
