"""Lightweight models used by the quality gates or as enrichment domains."""
