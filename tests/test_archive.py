"""Loading the raw fact tables: faults, typed rows, and loads that stopped."""

from __future__ import annotations

import json

import pytest

from pitwall.plans import archive
from pitwall.plans.archive import FAULTS, load_archive, loaded_table
from pitwall.session import fresh_folder
from tests.builders import constructor, constructor_standing, driver, driver_standing, race, result, tables


def _inputs(spark):
    results = [result(1, 1, 1, 1, "1", "25"), result(2, 1, 9, 9, "x", "abc"), result(3, 1, 1, 1, "\\N", None)]
    return tables(
        spark,
        races=[race(1, 1960, 1)],
        drivers=[driver(1)],
        constructors=[constructor(1)],
        results=[*results, *results[:2]],
        driver_standings=[driver_standing(1, 1, 1, "25", wins="one"), driver_standing(2, 8, 1, "25")],
        constructor_standings=[constructor_standing(1, 1, 1, "25", "1")],
    )


def _all(t, folder):
    names = (FAULTS, "results", "driver_standings", "constructor_standings")
    return {n: sorted(map(tuple, loaded_table(t, folder, n).collect()), key=str) for n in names}


def test_faulty_rows_are_set_aside_with_every_reason(spark):
    t, folder = _inputs(spark), fresh_folder(spark, "test_archive")
    faults = load_archive(t, folder).collect()
    assert sorted((r.fact_table, r.row_id, r.reason, r.value) for r in faults) == [
        ("driver_standings", 1, "bad_wins", "one"),
        ("driver_standings", 2, "unknown_race", "8"),
        ("results", 2, "bad_points", "abc"),
        ("results", 2, "bad_position", "x"),
        ("results", 2, "unknown_constructor", "9"),
        ("results", 2, "unknown_driver", "9"),
    ]
    raw = next(json.loads(r.row) for r in faults if r.reason == "bad_points")
    assert raw["resultId"] == 2 and raw["points"] == "abc"
    kept = loaded_table(t, folder, "results")
    assert sorted((r.resultId, r.position, r.points) for r in kept.collect()) == [(1, 1, 25.0), (3, None, 0.0)]
    assert loaded_table(t, folder, "driver_standings").count() == 0


def test_a_stopped_load_is_finished_and_a_finished_one_stays(spark, monkeypatch):
    t, whole, stopped = _inputs(spark), fresh_folder(spark, "test_archive"), fresh_folder(spark, "test_archive")
    load_archive(t, whole)
    write = archive.append_batch

    def stop_at_standings(path, batch, number):
        if path.endswith("/driver_standings"):
            raise KeyboardInterrupt
        return write(path, batch, number)

    monkeypatch.setattr(archive, "append_batch", stop_at_standings)
    with pytest.raises(KeyboardInterrupt):
        load_archive(t, stopped)
    monkeypatch.undo()
    with pytest.raises(ValueError):
        loaded_table(t, stopped, "driver_standings")
    for _ in range(2):
        load_archive(t, stopped)
        assert _all(t, stopped) == _all(t, whole)


def test_every_id_is_accepted_or_faulty(spark, sf0001):
    from pitwall.sources import read_tables

    t, folder = read_tables(spark, sf0001), fresh_folder(spark, "test_archive")
    faulty = {r.row_id for r in load_archive(t, folder).where("fact_table = 'results'").collect()}
    accepted = [r.resultId for r in loaded_table(t, folder, "results").select("resultId").collect()]
    ids = {r.resultId for r in t.results.select("resultId").distinct().collect()}
    assert len(accepted) == len(set(accepted)) and faulty and not faulty & set(accepted)
    assert faulty | set(accepted) == ids
