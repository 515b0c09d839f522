"""Structured Streaming jobs: continuous ingest of the raw social files and
live follower counts.  Each is restartable from its checkpoint folder without
losing or repeating rows."""

from graphweave.streaming.follower_counts import current_follower_counts, start_follower_counts
from graphweave.streaming.ingest import start_adjacency_ingest, start_user_names_ingest

__all__ = [
    "current_follower_counts",
    "start_adjacency_ingest",
    "start_follower_counts",
    "start_user_names_ingest",
]
