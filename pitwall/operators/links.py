"""Links between rows that share a group: connected groups and fewest steps.

Both operators take memberships (node, group) instead of pairs of nodes, so a
group of many members costs one row for each of them, not one for each pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from pitwall.session import fresh_folder, stored


def connected_groups(members: DataFrame) -> DataFrame:
    """Every node with the smallest node that it is linked to over any number of groups: node, first.

    Each step joins every node with the neighbour that comes first in an order
    drawn anew, and goes on with the links between what was joined. The links
    left shrink by a constant factor on average, so a long chain takes few steps.
    """
    heads = members.groupBy("group").agg(F.min("node").alias("b"))
    links = members.join(heads, "group").select(F.col("node").alias("a"), "b").distinct()
    links = stored(links, "member_links")
    # A node alone in its groups is its own head and takes part as a link to itself.
    steps = []
    while not steps or not links.isEmpty():
        a, b = F.col("a"), F.col("b")
        ends = [F.struct(one.alias("a"), other.alias("b")) for one, other in ((a, b), (b, a), (a, a))]
        around = links.select(F.inline(F.array(*ends)))
        order = F.struct(F.xxhash64("b", F.lit(len(steps))), "b")
        step = stored(around.groupBy("a").agg(F.min(order).getField("b").alias("to")), "joined_nodes")
        steps.append(step)
        moved = links.join(step.toDF("a", "new_a"), "a").join(step.toDF("b", "new_b"), "b").where("new_a <> new_b")
        between = moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        links = stored(between.distinct(), "member_links")
    found = steps.pop()
    while steps:
        found = steps.pop().join(found.toDF("to", "root"), "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    first = found.groupBy("to").agg(F.min("a").alias("first"))
    return found.join(first, "to").select(F.col("a").alias("node"), "first")


def fewest_steps(members: DataFrame, start: DataFrame) -> DataFrame:
    """Every node that can be reached from those of `start`: node, steps, via.

    One step leads to all nodes that share a group. `via` is the smallest linked
    node that is one step nearer, null for the start itself. The search goes on
    until a step reaches nobody new. Neighbours of the latest nodes are at most
    one step nearer or farther, so only the last two steps have to be left out.
    """
    spark, root = start.sparkSession, fresh_folder(start.sparkSession, "reached_nodes")
    node = members.schema["node"].dataType
    reached = start.select("node", F.lit(None).cast(node).alias("via")).distinct()
    schema, before, step = reached.schema, None, 0
    while True:
        reached.write.parquet(f"{root}/steps={step}")
        latest = spark.read.schema(schema).parquet(f"{root}/steps={step}")
        if latest.isEmpty():
            break
        passed = latest.select("node") if before is None else latest.select("node").unionByName(before)
        shared = members.join(latest.select("node"), "node").groupBy("group").agg(F.min("node").alias("via"))
        near = members.join(shared, "group").groupBy("node").agg(F.min("via").alias("via"))
        reached, before, step = near.join(passed, "node", "left_anti"), latest.select("node"), step + 1
    numbered = StructType([*schema.fields, StructField("steps", IntegerType())])
    return spark.read.schema(numbered).parquet(root).select("node", "steps", "via")
