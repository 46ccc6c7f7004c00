"""Written intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from pitwall.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """The same rows, written once as a table below `spark.checkpoint.dir` and read from there.

    Later steps that use the rows several times do not compute them again, and
    a lost executor costs only the read of its files.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
