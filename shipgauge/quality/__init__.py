"""Schema tests, validation checks, quarantine and audits."""
