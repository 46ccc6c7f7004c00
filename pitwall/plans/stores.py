"""Jobs that persist their results: the season store and the report file."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.plans.model import enriched_results
from pitwall.plans.report import report_document
from pitwall.sinks import read_by_season, read_json_document, write_by_season, write_json_document
from pitwall.sources import Tables


def store_enriched_results(t: Tables, table_path: str, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the enriched results split by season and return the table read back."""
    rows = enriched_results(t, p)
    write_by_season(rows, table_path)
    return read_by_season(rows.sparkSession, table_path, rows.columns, rows.schema)


def write_report(t: Tables, file_path: str, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Write the report document to `file_path` and describe the written file:
    its size in bytes and its number of top-level keys."""
    document = report_document(t, p)
    write_json_document(document, file_path)
    back = read_json_document(document.sparkSession, file_path)
    return back.select(
        "bytes", F.size(F.json_object_keys(F.col("document"))).alias("keys")
    )
