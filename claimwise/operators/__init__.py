"""Generic DataFrame operators, independent of the claims domain."""

from claimwise.operators.components import connected_components
from claimwise.operators.dedup import first_positions, keep_first, keep_positions
from claimwise.operators.joins import null_safe_anti_join, null_safe_inner_join
from claimwise.operators.keys import first_seen_keys, number_by
from claimwise.operators.topk import top_k_per_group

__all__ = [
    "connected_components", "first_positions", "first_seen_keys", "keep_first", "keep_positions",
    "null_safe_anti_join", "null_safe_inner_join", "number_by", "top_k_per_group",
]
