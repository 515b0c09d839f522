"""Graph operators: table transformations and iterative algorithms on a :class:`Graph`."""
from graphweave.operators.components import connected_components
from graphweave.operators.graph import (
    Graph,
    aggregate_messages,
    attach_names,
    build_graph,
    degrees,
    edge_view,
    endpoint_ids,
    filter_vertices,
    in_degrees,
    map_edges,
    map_vertices,
    out_degrees,
    top_k,
    triplets,
)
from graphweave.operators.propagate import propagate
from graphweave.operators.reach import widest_reach
from graphweave.operators.suggestions import follow_suggestions
from graphweave.operators.triangles import clustering_coefficient, simple_degrees, triangle_count, triangles_total

__all__ = [
    "Graph",
    "aggregate_messages",
    "attach_names",
    "build_graph",
    "clustering_coefficient",
    "connected_components",
    "degrees",
    "edge_view",
    "endpoint_ids",
    "filter_vertices",
    "follow_suggestions",
    "in_degrees",
    "map_edges",
    "map_vertices",
    "out_degrees",
    "propagate",
    "simple_degrees",
    "top_k",
    "triangle_count",
    "triangles_total",
    "triplets",
    "widest_reach",
]
