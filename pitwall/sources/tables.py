"""Scan the input tables by column name with fixed types.

Parquet is the default format; headed CSV exports are read with every cell as
text and then bound by header name, so the column order of a file never
matters. Columns a job may read but that a file lacks are filled with typed
nulls; the columns no job can do without are checked separately by
`required_columns_check` / `ensure_required_columns`.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.schemas import INPUT_TABLES, LOOKUP_COLUMNS, REQUIRED_COLUMNS, TABLE_COLUMNS
from pitwall.sinks.files import FileSystem

# Whole cells that a pandas-style CSV reader treats as missing by default.
PANDAS_NULL_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


@dataclass(frozen=True)
class Tables:
    """The six raw inputs of the championship jobs, as lazy DataFrames."""

    races: DataFrame
    results: DataFrame
    drivers: DataFrame
    constructors: DataFrame
    driver_standings: DataFrame
    constructor_standings: DataFrame
    shared: dict = field(default_factory=dict, compare=False, repr=False)
    persist_shared: bool = False

    def get(self, name: str) -> DataFrame:
        return getattr(self, name)

    def shared_frame(
        self, key: tuple, build: Callable[[], DataFrame], keep: bool = False
    ) -> DataFrame:
        """An intermediate built once per Tables and reused by every analysis.

        Reusing one DataFrame object lets Spark share its exchanges. With
        `persist_shared`, intermediates marked `keep` (small aggregates, not
        whole fact tables, whose filters must still reach the scans) are also
        kept in memory, spilling to disk, after their first computation, and
        are recomputed from lineage if an executor holding them is lost.
        """
        if key not in self.shared:
            df = build()
            if keep and self.persist_shared:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self.shared[key] = df
        return self.shared[key]

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy with one input replaced (for instance by a stream), sharing
        no intermediates with this one."""
        return replace(self, **{name: df}, shared={})

    def for_many_analyses(self) -> "Tables":
        """A copy whose shared intermediates are persisted: for jobs that run
        several analyses over the same inputs, such as the report."""
        return replace(self, shared={}, persist_shared=True)

    def release(self) -> None:
        """Drop persisted intermediates once the jobs using them are done."""
        for df in self.shared.values():
            df.unpersist()
        self.shared.clear()


def _bind(df: DataFrame, table: str) -> DataFrame:
    """Select the known columns of `table` by name and give them their types."""
    present = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    cols = []
    for name, dtype in TABLE_COLUMNS[table]:
        if name not in present:
            cols.append(F.lit(None).cast(dtype).alias(name))
        elif present[name] == dtype:
            cols.append(F.col(name))
        elif present[name] == "string":
            cols.append(F.col(name).try_cast(dtype).alias(name))
        else:
            cols.append(F.col(name).cast(dtype).alias(name))
    return df.select(*cols)


def table_schema(table: str) -> str:
    """The fixed schema of an input table as a DDL string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in TABLE_COLUMNS[table])


def table_location(spark: SparkSession, path: str, table: str) -> str:
    """`{path}/{table}.parquet` (a file or a folder of part files), or the
    folder `{path}/{table}` when only that exists."""
    named = f"{path}/{table}.parquet"
    plain = f"{path}/{table}"
    fs = FileSystem(spark, named)
    if not fs.exists(named) and fs.exists(plain):
        return plain
    return named


def read_table(spark: SparkSession, path: str, table: str, infer: bool = False) -> DataFrame:
    """Read one input table with its fixed schema.

    Columns are matched by name; a column the file lacks reads as null (the
    required ones are checked by `ensure_required_columns`). Giving the schema
    up front spares Spark reading file footers while planning. With `infer`,
    the file's own schema is read and each column is cast to its fixed type,
    for files whose physical types differ.
    """
    location = table_location(spark, path, table)
    if infer:
        return _bind(spark.read.parquet(location), table)
    return spark.read.schema(table_schema(table)).parquet(location)


def read_lookup(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a lookup table that only some jobs need."""
    return spark.read.schema(LOOKUP_COLUMNS[table]).parquet(table_location(spark, path, table))


def read_csv_table(
    spark: SparkSession,
    file_path: str,
    table: str,
    null_tokens: tuple[str, ...] = PANDAS_NULL_TOKENS,
    multi_line: bool = False,
) -> DataFrame:
    """Read one headed, quoted, UTF-8 CSV export bound to the table's schema.

    Every cell is read as text; a cell equal to one of `null_tokens` becomes
    null before typing. Quotes inside quoted fields are doubled. Set
    `multi_line` for files with line breaks inside quoted fields; each such
    file is read by one task, while others are split.
    """
    raw = (
        spark.read.option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", multi_line)
        .option("inferSchema", False)
        .csv(file_path)
    )
    tokens = list(null_tokens)
    if tokens:
        raw = raw.select(
            *[
                F.when(~F.col(c).isin(tokens), F.col(c)).alias(c)
                for c in raw.columns
            ]
        )
    return _bind(raw, table)


def read_tables(
    spark: SparkSession, path: str, fmt: str = "parquet", infer: bool = False, multi_line: bool = False
) -> Tables:
    """Read the six inputs from one folder, as `{table}.parquet` or `{table}.csv`.

    `multi_line` is for CSV files with line breaks inside quoted fields.
    """
    if fmt == "parquet":
        frames = {t: read_table(spark, path, t, infer) for t in INPUT_TABLES}
    elif fmt == "csv":
        frames = {t: read_csv_table(spark, f"{path}/{t}.csv", t, multi_line=multi_line) for t in INPUT_TABLES}
    else:
        raise ValueError(f"unknown input format {fmt!r}")
    return Tables(**frames)


def _raw_columns(spark: SparkSession, path: str, table: str, fmt: str) -> list[str]:
    if fmt == "parquet":
        return spark.read.parquet(table_location(spark, path, table)).columns
    return spark.read.option("header", True).csv(f"{path}/{table}.csv").columns


def required_columns_check(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """One row per required (table, column) telling whether the input has it.

    Names match exactly, case included. Extra columns are allowed and not
    listed. Only file schemas are read, never data.
    """
    rows = []
    for table, required in REQUIRED_COLUMNS.items():
        have = set(_raw_columns(spark, path, table, fmt))
        rows.extend((table, column, column in have) for column in required)
    return spark.createDataFrame(
        rows, "table_name string, column_name string, present boolean"
    )


def ensure_required_columns(spark: SparkSession, path: str, fmt: str = "parquet") -> None:
    """Stop before any analysis when an input lacks a required column."""
    missing = []
    for table, required in REQUIRED_COLUMNS.items():
        have = set(_raw_columns(spark, path, table, fmt))
        missing.extend(f"{table}.{c}" for c in required if c not in have)
    if missing:
        raise ValueError("inputs lack required columns: " + ", ".join(missing))
