"""Metrics for tuning the configuration: arrival delays, rolling window length and sharding."""
