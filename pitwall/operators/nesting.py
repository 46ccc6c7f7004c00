"""Aggregate expressions that nest rows into sorted maps and ordered lists.

Spark maps keep insertion order, so every map is built from a sorted entry
list, and every list is sorted explicitly: the output never depends on the
order in which rows reached the aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _by_fields(fields: Sequence[str]):
    def compare(a: Column, b: Column) -> Column:
        out = F.lit(0)
        for f in reversed(fields):
            out = (
                F.when(a[f] < b[f], F.lit(-1)).when(a[f] > b[f], F.lit(1)).otherwise(out)
            )
        return out

    return compare


def sorted_map(key: Column, value: Column) -> Column:
    """Aggregate: a map of key to value with keys in ascending order.

    Keys must be non-null and unique within the group. Values may be of any
    type, maps included, since only keys are compared.
    """
    entries = F.collect_list(F.struct(key.alias("k"), value.alias("v")))
    return F.map_from_entries(F.array_sort(entries, _by_fields(["k"])))


def ordered_list(order: Sequence[Column], value: Column) -> Column:
    """Aggregate: the group's values as an array, ordered by `order` ascending."""
    names = [f"_s{i}" for i in range(len(order))]
    entries = F.collect_list(
        F.struct(*[c.alias(n) for c, n in zip(order, names)], value.alias("_v"))
    )
    return F.transform(F.array_sort(entries, _by_fields(names)), lambda x: x["_v"])
