"""Single-file output on the cluster's file system.

Spark writes folders of part files; the report is one JSON document at one
path. It is written by Spark into a staging folder beside the target, and
the single part file is then renamed onto the target with overwrite, so a
reader sees either the old file or the complete new one, never a partial one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class FileSystem:
    """The Hadoop file system of a path, through the session's JVM."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path_cls = self._jvm.org.apache.hadoop.fs.Path
        self.fs = self._path_cls(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._path_cls(p)

    def exists(self, p: str) -> bool:
        return bool(self.fs.exists(self.path(p)))

    def matches(self, pattern: str) -> bool:
        """Whether any path fits a glob pattern."""
        return bool(self.fs.globStatus(self.path(pattern)))

    def children(self, p: str) -> list[str]:
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self.fs.listStatus(self.path(p))]

    def size(self, p: str) -> int:
        return int(self.fs.getFileStatus(self.path(p)).getLen())

    def delete_own(self, p: str) -> None:
        """Delete a folder this process created in the current run."""
        self.fs.delete(self.path(p), True)

    def replace(self, src: str, dst: str) -> None:
        """Rename src onto dst, replacing dst if it exists."""
        jvm = self._jvm
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            self.path(dst).toUri(), self._conf
        )
        rename = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
        options = jvm.java.lang.reflect.Array.newInstance(rename._java_lang_class, 1)
        options[0] = rename.OVERWRITE
        context.rename(self.path(src), self.path(dst), options)


def write_json_document(document: DataFrame, file_path: str) -> str:
    """Write the single `document` string of a one-row DataFrame as a UTF-8
    file holding exactly the document's bytes; replaces any earlier file at
    `file_path`.

    The document must be a JSON object. Spark's text writer ends every row
    with its line separator; writing the object without its closing brace and
    using the brace as the separator gives the exact bytes, with no trailing
    newline.
    """
    spark = document.sparkSession
    staging = f"{file_path}.staging-{uuid.uuid4().hex}"
    text = F.col("document")
    body = F.when(
        text.startswith("{") & text.endswith("}"), F.expr("substr(document, 1, length(document) - 1)")
    ).otherwise(F.raise_error(F.lit("the document is not a JSON object")))
    # repartition, not coalesce: a coalesce would pull the whole upstream
    # stage into one task; the shuffle moves only the one-row document.
    (
        document.select(body.alias("value"))
        .repartition(1)
        .write.option("lineSep", "}")
        .option("encoding", "UTF-8")
        .text(staging)
    )
    fs = FileSystem(spark, staging)
    parts = [n for n in fs.children(staging) if n.startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one part file in {staging}, found {len(parts)}")
    fs.replace(f"{staging}/{parts[0]}", file_path)
    fs.delete_own(staging)
    return file_path


def read_json_document(spark: SparkSession, file_path: str) -> DataFrame:
    """The file as one row: its text as `document` and its size in bytes as
    `bytes`."""
    text = spark.read.text(file_path, wholetext=True)
    return text.select(
        F.col("value").alias("document"), F.octet_length("value").cast("bigint").alias("bytes")
    )
