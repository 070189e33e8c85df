"""Reusable DataFrame operators."""

from .asof import backward_asof, nearest_key
from .dedup import latest_per_key
from .diff import multiset_diff
from .ranking import ordered_rank, top_n, top_n_per_group

__all__ = ["latest_per_key", "multiset_diff", "backward_asof", "nearest_key", "ordered_rank",
           "top_n", "top_n_per_group"]
