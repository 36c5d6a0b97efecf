"""Data quality gates that block bad builds, and audit reports on the source and lookup tables."""
