"""graphweave: graph analytics on Spark DataFrames.

A graph is a vertex table and an edge table; every operator is a Spark job of
joins, aggregates and built-in expressions, so it runs unchanged from a laptop
to a cluster.  See the README for the list of jobs.
"""

from graphweave.operators.graph import Graph, build_graph

__all__ = ["Graph", "build_graph"]
