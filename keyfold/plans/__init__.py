"""Pipeline definitions (configuration, divisions, runs) and execution phases (preflight, build, serve)."""
