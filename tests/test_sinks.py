"""Season store, merge table and JSON file: round trips and reruns."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.operators import grouping
from pitwall.plans.model import enriched_results
from pitwall.session import fresh_folder
from pitwall.sinks import (
    append_batch, merge_batch, read_appended, read_json_document, read_merged, write_by_season,
    write_json_document,
)
from pitwall.sources import read_tables


def _sorted(df):
    return sorted(tuple(r) for r in df.collect())


def test_season_store_round_trip_and_replaces_only_written_seasons(spark, sf0001):
    t = read_tables(spark, sf0001)
    rows = enriched_results(t)
    table = fresh_folder(spark, "test-season-store")
    back = jobs.enriched_results_store(spark, sf0001, table_path=table)
    assert back.columns == rows.columns
    assert _sorted(back) == _sorted(rows)
    year = rows.agg(F.min("year")).first()[0]
    one_year = rows.where(F.col("year") == year).orderBy("resultId").limit(3)
    write_by_season(one_year, table)
    again = spark.read.parquet(table)
    assert again.where(F.col("year") == year).count() == 3
    assert again.where(F.col("year") != year).count() == rows.where(F.col("year") != year).count()


def test_merge_replaces_inserts_and_skips_committed_batches(spark):
    table = fresh_folder(spark, "test-merge")
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], "k int, v string, n int")
    second = spark.createDataFrame([(2, "c", 2), (2, "d", 3), (3, "e", 1)], "k int, v string, n int")
    assert merge_batch(table, first, ["k"], [("n", "desc")], 1)
    assert merge_batch(table, second, ["k"], [("n", "desc")], 2)
    assert not merge_batch(table, second, ["k"], [("n", "desc")], 2)
    assert _sorted(read_merged(spark, table)) == [(1, "a", 1), (2, "d", 3), (3, "e", 1)]
    assert merge_batch(table, second, ["k"], [("n", "desc")], 3)
    assert _sorted(read_merged(spark, table)) == [(1, "a", 1), (2, "d", 3), (3, "e", 1)]


def test_append_table_counts_each_batch_once(spark):
    table = fresh_folder(spark, "test-append")
    rows = spark.createDataFrame([(1,), (1,)], "k int")
    assert append_batch(table, rows, 0)
    assert not append_batch(table, rows, 0)
    assert append_batch(table, rows, 1)
    assert read_appended(spark, table, "k int").count() == 4
    assert read_appended(spark, fresh_folder(spark, "test-empty"), "k int").count() == 0


def test_json_file_is_replaced_and_reads_back_unchanged(spark):
    target = f"{fresh_folder(spark, 'test-json')}/doc.json"
    for text in ('{"a":"Ñ"}', '{"b":[1,2]}'):
        write_json_document(spark.createDataFrame([(text,)], "document string"), target)
    back = read_json_document(spark, target).first()
    assert back.document == '{"b":[1,2]}'
    assert back.bytes == len('{"b":[1,2]}'.encode())
    with open(target.replace("file:", ""), "rb") as f:
        assert f.read() == '{"b":[1,2]}'.encode()


def test_report_file_is_strict_json_with_twelve_keys(spark, sf0001):
    target = f"{fresh_folder(spark, 'test-report')}/report.json"
    row = jobs.report_json_sink(spark, sf0001, file_path=target).first()
    assert row.keys == 12
    back = read_json_document(spark, target).first()
    json.loads(back.document, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    assert back.document == jobs.report_document(spark, sf0001).first().document
    assert row.bytes == back.bytes == len(back.document.encode("utf-8"))


def test_partitioned_merge_rewrites_only_touched_partitions(spark):
    table = fresh_folder(spark, "test-merge-parts")
    part = F.col("y")
    first = spark.createDataFrame([(2000, 1, "a"), (2001, 2, "b")], "y int, k int, v string")
    late = spark.createDataFrame([(2000, 1, "c"), (2000, 3, "d")], "y int, k int, v string")
    assert merge_batch(table, first, ["y", "k"], [("v", "asc")], 1, part)
    assert merge_batch(table, late, ["y", "k"], [("v", "asc")], 2, part)
    assert _sorted(read_merged(spark, table)) == [(2000, 1, "c"), (2000, 3, "d"), (2001, 2, "b")]
    assert _sorted(read_merged(spark, table, [2001])) == [(2001, 2, "b")]
    assert read_merged(spark, table, [1999]) is None
    newest = sorted(p for p in os.listdir(table.replace("file:", "")) if p.startswith("batch="))[-1]
    assert sorted(n for n in os.listdir(os.path.join(table.replace("file:", ""), newest)) if n.startswith("_part=")) == ["_part=2000"]


def test_merge_deals_a_long_file_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 1000)
    source = fresh_folder(spark, "test-merge-source")
    spark.range(20_000, numPartitions=1).selectExpr("id AS k", "id % 7 AS v").write.parquet(source)
    table = fresh_folder(spark, "test-merge-tasks")
    for batch_id in (1, 2):
        assert merge_batch(table, spark.read.parquet(source), ["k"], [("v", "asc")], batch_id, F.col("k") % 2)
        merged = read_merged(spark, table)
        task = F.regexp_extract(F.input_file_name(), r"part-(\d+)", 1)
        per_task = merged.groupBy(task).count().agg(F.max("count"), F.sum("count")).first()
        assert per_task[0] < 2000 and per_task[1] == 20_000


def test_merge_keeps_rows_whose_key_has_a_null(spark):
    table = fresh_folder(spark, "test-merge-null-keys")
    batch = spark.createDataFrame([(1, None, "a"), (1, 2, "b")], "j int, k int, v string")
    for batch_id in (1, 2, 3):
        assert merge_batch(table, batch, ["j", "k"], [("v", "asc")], batch_id)
    assert sorted(r.v for r in read_merged(spark, table).collect()) == ["a", "a", "a", "b"]
