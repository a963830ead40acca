"""Data quality checks that can block a build, and audits for manual review."""
