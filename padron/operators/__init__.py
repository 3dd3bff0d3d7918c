"""Reusable DataFrame operators: blocked similarity join, keyword
containment join, best-per-group selection, merges and graph components."""

from padron.operators.similarity_join import similarity_join, self_similarity_join
from padron.operators.ranking import best_per_group, top_k_per_group
from padron.operators.graph import connected_components

__all__ = ["similarity_join", "self_similarity_join",
           "best_per_group", "top_k_per_group", "connected_components"]
