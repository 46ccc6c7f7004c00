"""Top-k and row numbering.

`top_k_per_group` is `row_number() <= k` over a window; Spark plans it with a
partial WindowGroupLimit before the shuffle, so each task forwards at most k
rows per group. `top_k` is a global ORDER BY ... LIMIT k, planned as a
TakeOrderedAndProject that merges per-task top-k lists. `global_row_number`
numbers a large table 1..N without funnelling it through one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pitwall.session import checkpoint_root


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, rank_col: str = "rank"
) -> DataFrame:
    """Rows ranked 1..k within each group of `keys` by `order` (a total order)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows of `df` under `order`, numbered 1..k in `rank_col`.

    The limit comes first, so the numbering window only ever sees k rows.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))


def global_row_number(
    df: DataFrame, order: Sequence[Column], rank_col: str = "rank"
) -> DataFrame:
    """Number every row 1..N under a total `order`, distributed.

    Rows are range-partitioned by the order, sorted inside each partition and
    checkpointed, which fixes every row's partition and position. A row's
    position inside its partition is then the lower 33 bits of
    `monotonically_increasing_id()` (its documented layout: partition id above,
    record number below), so no second shuffle is needed. A prefix sum of the
    partition sizes (one row per partition, so bounded by the partition count
    and broadcast) shifts the local numbers into global ones.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order).checkpoint()
    record = F.monotonically_increasing_id()
    numbered = ranged.select(
        "*",
        F.shiftright(record, 33).alias("_part"),
        (record.bitwiseAND(F.lit((1 << 33) - 1)) + F.lit(1)).alias("_local"),
    )
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.withColumn(
        "_offset",
        F.sum("_size").over(
            Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).select("_part", F.coalesce(F.col("_offset"), F.lit(0)).alias("_offset"))
    return (
        numbered.join(F.broadcast(offsets), "_part")
        .withColumn(rank_col, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )
