"""As-of expansion: the latest row at or before every point of a calendar.

Spark has no as-of join in its DataFrame API. It is composed here from a
window and a range join: `lead()` gives each row the half-open interval
[time, next time) during which it is the latest, and an equi-join on the
partition keys with a range condition against the calendar emits one row per
calendar point inside that interval. Each input row meets only the calendar
points of its own partition (a season's rounds), so the work is bounded by
output size, not by pairs of rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_expand(
    rows: DataFrame,
    calendar: DataFrame,
    partition_keys: Sequence[str],
    entity_keys: Sequence[str],
    time_col: str,
    point_col: str,
    source_col: str = "source_time",
    point_columns: Sequence[str] = (),
) -> DataFrame:
    """For every calendar point and entity, the entity's latest row.

    `rows` must be unique per (partition_keys, entity_keys, time_col).
    `calendar` holds (partition_keys, point_col). An entity is absent at
    points before its first row, and nothing carries across partitions. The
    whole row carries forward, nulls included. The output has the columns of
    `rows` with `time_col` renamed to `source_col`, plus `point_col` and the
    calendar's `point_columns`.
    """
    w = Window.partitionBy(*partition_keys, *entity_keys).orderBy(time_col)
    ranged = rows.withColumn("_next", F.lead(time_col).over(w))
    cal = calendar.select(
        *[F.col(k).alias(f"_cal_{k}") for k in partition_keys], F.col(point_col).alias("_point"), *point_columns
    )
    cond = [F.col(k) == F.col(f"_cal_{k}") for k in partition_keys]
    cond.append(F.col("_point") >= F.col(time_col))
    cond.append(F.col("_next").isNull() | (F.col("_point") < F.col("_next")))
    joined = ranged.join(cal, cond, "inner")
    keep = [c for c in rows.columns if c != time_col]
    return joined.select(
        *keep,
        F.col(time_col).alias(source_col),
        F.col("_point").alias(point_col),
        *point_columns,
    )
