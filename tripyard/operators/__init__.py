"""Distributed building blocks shared by the jobs."""

from tripyard.operators.lookup import bounded_broadcast, lookup_join, zone_lookup
from tripyard.operators.ranking import rank_desc_bounded

__all__ = [
    "bounded_broadcast",
    "lookup_join",
    "rank_desc_bounded",
    "zone_lookup",
]
