"""Streaming jobs end equal to their batch jobs, across stops and late files."""

from __future__ import annotations

import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitwall.plans.constructors import constructor_wins_by_season
from pitwall.plans.countries import country_stats_per_season
from pitwall.plans.drivers import race_top10_drivers
from pitwall.plans.report import report_document
from pitwall.session import fresh_folder
from pitwall.sinks import read_json_document, read_merged
from pitwall.sources import read_tables
from pitwall.streaming import (
    constructor_wins_stream,
    country_stats_stream,
    live_leaderboard_stream,
    report_refresh_stream,
)
from pitwall.streaming import jobs as stream_jobs
from pitwall.streaming.jobs import current_country_stats, current_leaderboard
from tests.compare import canonical_rows


def _split(source: str, table: str, folder: str, parts: int) -> list[str]:
    """Write `table` as `parts` files; the last part repeats rows of the first
    races, as late arrivals would."""
    rows = pq.read_table(os.path.join(source, f"{table}.parquet"))
    size = (rows.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        piece = rows.slice(i * size, size)
        if i == parts - 1:
            piece = pa.concat_tables([piece, rows.slice(0, 25)])
        path = os.path.join(folder, f"{table}-{i}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


def _landing(parts_dir: str) -> str:
    return tempfile.mkdtemp(prefix="pitwall-landing-", dir=parts_dir)


def _all_rows(spark, t, table, folder):
    return t.with_table(table, spark.read.parquet(*[os.path.join(folder, f) for f in sorted(os.listdir(folder)) if f.startswith(table)]))


def _move_in(path: str, landing: str) -> None:
    os.link(path, os.path.join(landing, os.path.basename(path)))


def test_wins_stream_survives_a_stop(spark, sf0001):
    t = read_tables(spark, sf0001)
    parts = tempfile.mkdtemp(prefix="pitwall-parts-")
    files = _split(sf0001, "results", parts, 3)
    landing = _landing(parts)
    work = fresh_folder(spark, "test-wins-stream")
    for f in files[:2]:
        _move_in(f, landing)
    constructor_wins_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    _move_in(files[2], landing)
    constructor_wins_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    expected = constructor_wins_by_season(_all_rows(spark, t, "results", landing))
    got = read_merged(spark, f"{work}/table").select("year", "constructor", "wins")
    assert canonical_rows(got.collect()) == canonical_rows(expected.collect())


def test_country_stream_counts_drivers_exactly(spark, sf0001):
    t = read_tables(spark, sf0001)
    parts = tempfile.mkdtemp(prefix="pitwall-parts-")
    landing = _landing(parts)
    for f in _split(sf0001, "results", parts, 3):
        _move_in(f, landing)
    work = fresh_folder(spark, "test-country-stream")
    country_stats_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    expected = country_stats_per_season(_all_rows(spark, t, "results", landing))
    got = current_country_stats(spark, f"{work}/table")
    assert canonical_rows(got.collect()) == canonical_rows(expected.collect())


def test_leaderboard_stream_revises_earlier_races(spark, sf0001):
    t = read_tables(spark, sf0001)
    parts = tempfile.mkdtemp(prefix="pitwall-parts-")
    files = _split(sf0001, "driver_standings", parts, 3)
    landing = _landing(parts)
    work = fresh_folder(spark, "test-board-stream")
    _move_in(files[0], landing)
    live_leaderboard_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    for f in files[1:]:
        _move_in(f, landing)
    live_leaderboard_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    expected = race_top10_drivers(_all_rows(spark, t, "driver_standings", landing))
    got = current_leaderboard(spark, f"{work}/table")
    assert canonical_rows(got.collect()) == canonical_rows(expected.collect())


def test_report_stream_ends_with_the_batch_document(spark, sf0001):
    t = read_tables(spark, sf0001)
    parts = tempfile.mkdtemp(prefix="pitwall-parts-")
    landing = _landing(parts)
    full = t
    for table in ("results", "driver_standings", "constructor_standings"):
        for f in _split(sf0001, table, parts, 2):
            _move_in(f, landing)
        full = _all_rows(spark, full, table, landing)
    work = fresh_folder(spark, "test-report-stream")
    document = f"{work}/report.json"
    for q in report_refresh_stream(t, landing, f"{work}/landing", document, f"{work}/checkpoint"):
        q.awaitTermination()
    got = read_json_document(spark, document).first().document
    assert got == report_document(full).first().document


@pytest.mark.parametrize("layout", ["results.parquet", "results"])
def test_streams_read_folders_of_part_files(spark, sf0001, layout):
    t = read_tables(spark, sf0001)
    landing = tempfile.mkdtemp(prefix="pitwall-landing-")
    t.results.repartition(3).write.parquet(os.path.join(landing, layout))
    work = fresh_folder(spark, "test-folder-stream")
    constructor_wins_stream(t, landing, f"{work}/table", f"{work}/checkpoint").awaitTermination()
    got = read_merged(spark, f"{work}/table").select("year", "constructor", "wins")
    assert canonical_rows(got.collect()) == canonical_rows(constructor_wins_by_season(t).collect())


def test_a_stream_without_input_is_an_error(spark, sf0001):
    landing = tempfile.mkdtemp(prefix="pitwall-landing-")
    with pytest.raises(FileNotFoundError):
        constructor_wins_stream(read_tables(spark, sf0001), landing, f"{landing}/table", f"{landing}/checkpoint")


def test_report_is_refreshed_after_a_stop_between_landing_and_refresh(spark, sf0001, monkeypatch):
    t = read_tables(spark, sf0001)
    work = fresh_folder(spark, "test-report-restart")
    document = f"{work}/report.json"

    def start():
        return report_refresh_stream(t, sf0001, f"{work}/landing", document, f"{work}/checkpoint")

    def stop(*_):
        raise RuntimeError("stopped before the refresh")

    with monkeypatch.context() as patched:
        patched.setattr(stream_jobs, "write_json_document", stop)
        for query in start():
            with pytest.raises(StreamingQueryException):
                query.awaitTermination()
    for query in start():
        query.awaitTermination()
    assert read_json_document(spark, document).first().document == report_document(t).first().document
