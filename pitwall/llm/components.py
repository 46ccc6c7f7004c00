"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.llm.staging import stored


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it is connected to: node, component.

    `links` has the long columns a and b. Each step joins every node with the
    neighbour that comes first in an order drawn anew for the step, and goes on
    with the links between what was joined. The links left shrink by a constant
    factor on average, whatever the shape or size of a component, and a node
    with very many links is only ever aggregated, never gathered.
    """
    edges = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    joined = []
    while not edges.isEmpty():
        order = F.struct(F.xxhash64("b", F.lit(len(joined))), "b")
        around = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        around = around.unionByName(around.select("a", F.col("a").alias("b")))
        step = stored(around.groupBy("a").agg(F.min(order).getField("b").alias("to")), "joined")
        joined.append(step)
        left, right = step.toDF("a", "new_a"), step.toDF("b", "new_b")
        moved = edges.join(left, "a").join(right, "b").where("new_a <> new_b")
        ends = F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
        edges = stored(moved.select(*ends).distinct(), "links")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = joined.pop()
    while joined:
        later = found.toDF("to", "root")
        found = joined.pop().join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    smallest = found.groupBy("to").agg(F.min("a").alias("component"))
    return found.join(smallest, "to").select(F.col("a").alias("node"), "component")
