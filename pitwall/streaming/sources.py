"""File streams of the fact tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sinks.files import FileSystem
from pitwall.sources.tables import _bind, table_schema


def stream_location(spark: SparkSession, folder: str, table: str) -> str:
    """The path pattern under which `folder` holds a table.

    `{table}*.parquet`, each a file or a folder of part files, or else the
    folder `{table}`. A folder with neither is an error, not an empty stream.
    """
    named, plain = f"{folder}/{table}*.parquet", f"{folder}/{table}"
    fs = FileSystem(spark, folder)
    if fs.matches(named):
        return named
    if fs.exists(plain):
        return plain
    raise FileNotFoundError(f"neither {named} nor {plain} exists")


def read_stream(
    spark: SparkSession, folder: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the parquet files of a table in `folder` in arrival order.

    See `stream_location` for where they may lie. Each micro-batch takes at most `files_per_batch` new files; columns are
    bound by name to the table's fixed schema, as for batch reads.
    """
    raw = (
        spark.readStream.schema(table_schema(table))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(stream_location(spark, folder, table))
    )
    return _bind(raw, table)
