"""Data sources and sinks: input table definitions, CSV exports, stored tables and backups."""
