"""Tables fed batch by batch, each batch committed exactly once.

Both kinds keep one folder per committed batch id (`batch=<id>-<uuid>`,
visible once Spark has written its `_SUCCESS` marker). A batch whose id is
already committed is skipped, so rerunning a stopped sequence of batches, or
replaying a stream epoch, leaves the same table. Nothing is deleted: earlier
batch folders stay readable as the table's history.

* An append table (`append_batch` / `read_appended`) adds each batch's rows.
* A merge table (`merge_batch` / `read_merged`) is keyed. Its rows are
  split into partitions by an expression of the key (a season, or a hash
  bucket). A batch rewrites only the partitions it touches: their earlier
  rows whose key is not in the batch, plus the batch's best row per key.
  The table is, for every partition, its version in the latest batch that
  touched it. A batch therefore costs the size of the partitions it touches,
  not of the whole table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pitwall.operators import best_row_per_group, deal_rows
from pitwall.sinks.files import FileSystem

_PREFIX = "batch="
_PART = "_part"
_NEW = "_new"
_UNKEYED = "_unkeyed"


def _batch_folder(table_path: str, batch_id: int) -> str:
    return f"{table_path}/{_PREFIX}{batch_id:012d}-{uuid.uuid4().hex}"


def committed_batches(spark: SparkSession, table_path: str) -> dict[int, str]:
    """Committed folder of every batch id, in ascending id order."""
    fs = FileSystem(spark, table_path)
    out: dict[int, str] = {}
    for name in sorted(fs.children(table_path)):
        if not name.startswith(_PREFIX):
            continue
        folder = f"{table_path}/{name}"
        if fs.exists(f"{folder}/_SUCCESS"):
            out.setdefault(int(name[len(_PREFIX):].split("-")[0]), folder)
    return dict(sorted(out.items()))


def _latest_partitions(spark: SparkSession, table_path: str, below: int | None = None) -> dict[str, str]:
    """Folder of the latest version of every partition (optionally from
    batches with an id below `below`)."""
    fs = FileSystem(spark, table_path)
    latest: dict[str, str] = {}
    for batch_id, folder in committed_batches(spark, table_path).items():
        if below is not None and batch_id >= below:
            continue
        for name in fs.children(folder):
            if name.startswith(f"{_PART}="):
                latest[name[len(_PART) + 1:]] = f"{folder}/{name}"
    return latest


def read_merged(
    spark: SparkSession, table_path: str, parts: Sequence[object] | None = None
) -> DataFrame | None:
    """The merge table as of its latest committed batch, or None when empty.

    With `parts`, only those partition values are read (their folders alone
    are opened); None is returned when none of them exists yet.
    """
    latest = _latest_partitions(spark, table_path)
    if parts is not None:
        wanted = {str(v) for v in parts}
        latest = {k: v for k, v in latest.items() if k in wanted}
    if not latest:
        return None
    return spark.read.parquet(*latest.values())


def merge_batch(
    table_path: str,
    batch: DataFrame,
    keys: Sequence[str],
    prefer: Sequence[tuple[str, str]],
    batch_id: int,
    partition: Column | None = None,
) -> bool:
    """Merge `batch` into the table by `keys`; returns False if already merged.

    Within the batch, the row sorting first under `prefer` stands for its
    key; it replaces the table's row of the same key, and new keys are
    inserted. `partition` is an expression of the key columns that places a
    row in its partition (default: one partition). The set of touched
    partitions is small by construction (bounded by the partition count) and
    is the only thing brought to the driver.
    """
    spark = batch.sparkSession
    if batch_id in committed_batches(spark, table_path):
        return False
    part = (partition if partition is not None else F.lit("0")).cast("string")
    columns = batch.columns
    touched = {r[0] for r in batch.select(part.alias(_PART)).distinct().collect()}
    earlier = _latest_partitions(spark, table_path, below=batch_id)
    paths = [earlier[p] for p in sorted(touched) if p in earlier]
    rows = batch.select(*columns, F.lit(1).alias(_NEW), F.lit(None).cast("bigint").alias(_UNKEYED))
    if paths:
        # A key with a null equals no other, so each such row of the table is a group of its own.
        unkeyed = F.when(reduce(or_, [F.col(k).isNull() for k in keys]), F.monotonically_increasing_id())
        current = spark.read.parquet(*paths).select(*columns, F.lit(0).alias(_NEW), unkeyed.alias(_UNKEYED))
        rows = rows.unionByName(current)
    # Grouped by partition first, the rows are already in the order in which they are written.
    merged = best_row_per_group(
        deal_rows(rows, keys).withColumn(_PART, part),
        [_PART, *keys, _UNKEYED],
        [(_NEW, "desc"), *prefer],
        [c for c in columns if c not in keys],
    ).select(*columns, _PART)
    merged.write.partitionBy(_PART).parquet(_batch_folder(table_path, batch_id))
    return True


def append_batch(table_path: str, batch: DataFrame, batch_id: int) -> bool:
    """Add the batch's rows to an append table; returns False if already added."""
    spark = batch.sparkSession
    if batch_id in committed_batches(spark, table_path):
        return False
    batch.write.parquet(_batch_folder(table_path, batch_id))
    return True


def read_appended(spark: SparkSession, table_path: str, schema: StructType | str) -> DataFrame:
    """Every committed batch of an append table; empty with `schema` (a
    StructType or DDL string) if none."""
    folders = list(committed_batches(spark, table_path).values())
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*folders)


def read_batch(spark: SparkSession, table_path: str, batch_id: int) -> DataFrame:
    """The rows of one committed batch alone."""
    folders = committed_batches(spark, table_path)
    if batch_id not in folders:
        raise ValueError(f"{table_path} holds no complete batch {batch_id}")
    return spark.read.parquet(folders[batch_id])
