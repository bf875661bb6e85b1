"""Operators for preparing language-model training data: search, deduplication, tokens, filters, mixing.

Nothing else in the library imports this subpackage.  The operators take and return
DataFrames; :mod:`brandpulse.llm.queries` applies each to a whole table of a table folder.
"""
