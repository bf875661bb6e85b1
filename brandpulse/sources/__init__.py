"""Sources: raw post lines from files or streams, and the typed tables the jobs share."""

from brandpulse.sources.catalog import read_table

__all__ = [
    "read_table",
]
