"""Data quality checks on raw tables and marts: build validation, integrity, load deltas and reconciliation."""
