"""DataFrame operators: enrichment, graph construction, analytics, windows and table edits."""
