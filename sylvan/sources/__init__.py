"""Table reads, tile ids, schema conformance and sinks."""
