"""Tables maintained by Structured Streaming, for consumers that need fresher data than the nightly build."""
