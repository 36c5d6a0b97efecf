"""Incremental table updates from new rows only, for when a full refresh exceeds the nightly batch window."""
