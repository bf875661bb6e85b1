"""Structured Streaming jobs: the live brand snapshot, the mention log, the graph sink, the raw
archive and the streaming aggregates."""
