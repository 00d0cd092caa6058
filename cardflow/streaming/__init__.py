"""Structured Streaming: feed sources and replay, the bronze, silver and gold
chain, streaming reports, per-batch pricing, scoring and the sinks that make
restarts safe."""
