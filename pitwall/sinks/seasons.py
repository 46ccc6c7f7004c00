"""A table folder split into one part per season.

Writes replace only the seasons present in the written rows (dynamic
partition overwrite), and Spark's commit protocol publishes a season only
when the whole job succeeds, so a stopped run leaves no partial or doubled
season. Readers prune seasons by folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_by_season(df: DataFrame, table_path: str, season_col: str = "year") -> None:
    """Write `df` under `table_path`, one folder per season, replacing only
    the seasons that `df` holds.

    Rows are rebalanced by season first: small seasons get one file each, and
    large ones are split over several tasks.
    """
    (
        df.hint("rebalance", season_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(season_col)
        .parquet(table_path)
    )


def read_by_season(
    spark: SparkSession, table_path: str, columns: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """Read the season table back with its columns in `columns` order.

    A table without any season can only be read with its `schema`.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path).select(*columns)
