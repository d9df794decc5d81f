"""Incremental jobs: tiles are scored as their inputs arrive, with progress kept
in a Structured Streaming checkpoint."""
