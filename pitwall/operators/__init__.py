"""Reusable DataFrame operators: best row per group, top-k, as-of, nesting."""

from pitwall.operators.asof import asof_expand
from pitwall.operators.grouping import best_row_per_group, deal_rows
from pitwall.operators.nesting import ordered_list, sorted_map
from pitwall.operators.ranking import global_row_number, top_k, top_k_per_group

__all__ = [
    "asof_expand",
    "best_row_per_group",
    "deal_rows",
    "global_row_number",
    "ordered_list",
    "sorted_map",
    "top_k",
    "top_k_per_group",
]
