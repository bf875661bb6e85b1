"""Graph algorithms on any (vertices, edges) pair of DataFrames.

Each is a loop of joins and aggregations driven from the Spark driver, in which only scalar
counts reach the driver.  Every step is checkpointed to the shared checkpoint folder, which
cuts the lineage so that plans do not grow and a lost executor recomputes one step at most.
"""
from brandpulse.algorithms.louvain import louvain, modularity
from brandpulse.algorithms.pagerank import pagerank

__all__ = ["louvain", "modularity", "pagerank"]
