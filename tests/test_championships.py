"""Standings, teammates, lap records and ratings on hand-built rows with worked answers."""

from __future__ import annotations

import re

import numpy as np
import pytest

from pitwall import jobs
from pitwall.operators import grouping
from pitwall.operators.effects import crossed_effects
from pitwall.plans import championships, charts, duels, ratings
from tests.builders import constructor_standing, driver, driver_standing, race, result, tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def _race(race_id, year, rnd, series=1):
    return race(race_id, year, rnd) | {"seriesId": series}


def test_standings_carry_totals_share_positions_and_skip_unknown_races(spark):
    results = [
        result(1, 1, 1, 7, "1", "25"), result(2, 1, 2, 7, "2", "18"), result(3, 1, 3, 8, "3", "18"),
        # Driver 1 leaves after the first race. Race 99 is not in the calendar.
        result(4, 2, 2, 7, "2", "7"), result(5, 2, 3, 8, "1", "7"), result(6, 99, 3, 8, "1", "25"),
        result(7, 4, 3, 8, "1", "10"),
    ]
    t = tables(
        spark,
        races=[_race(1, 1955, 1), _race(2, 1955, 2), _race(3, 1955, 3), _race(4, 1955, 1, series=2)],
        results=[*results, results[0]],
        driver_standings=[driver_standing(1, 1, 1, "25"), driver_standing(2, 1, 1, "24"), driver_standing(3, 2, 2, "abc")],
        constructor_standings=[constructor_standing(1, 2, 7, "50", "1")],
    )
    assert _rows(championships.standings_from_results(t)) == sorted(
        [
            (1, "driver", 1, 25.0, 1, 1, 25.0), (1, "driver", 2, 18.0, 0, 2, None), (1, "driver", 3, 18.0, 0, 2, None),
            (1, "constructor", 7, 43.0, 1, 1, None), (1, "constructor", 8, 18.0, 0, 2, None),
            (2, "driver", 1, 25.0, 1, 1, None), (2, "driver", 2, 25.0, 0, 3, 0.0), (2, "driver", 3, 25.0, 1, 1, None),
            (2, "constructor", 7, 50.0, 1, 1, 50.0), (2, "constructor", 8, 25.0, 1, 2, None),
            (4, "driver", 3, 10.0, 1, 1, None), (4, "constructor", 8, 10.0, 1, 1, None),
        ],
        key=str,
    )


def test_teammate_duels(spark):
    results = [
        result(1, 1, 1, 7, "2", "0"), result(2, 1, 2, 7, "5", "0"), result(3, 1, 2, 7, "1", "0"),
        result(4, 2, 1, 7, "4", "0"), result(5, 2, 2, 7, "\\N", "0"),
        result(6, 3, 1, 7, "\\N", "0"), result(7, 3, 2, 7, "\\N", "0"), result(8, 3, 3, 7, "1", "0"),
        result(9, 3, 4, 8, "2", "0"), result(10, 3, 5, 7, "3", "0"),
    ]
    t = tables(
        spark,
        races=[race(i, 2010, i) for i in (1, 2, 3)],
        # Driver 5 is too young, driver 3 is in no table.
        drivers=[driver(1), driver(2), driver(4), driver(5, dob="1995-01-01")],
        results=[*results, *results[:2]],
    )
    one, two = "Ann Driver1", "Ann Driver2"
    assert _rows(duels.teammate_duels(t)) == [
        (2010, 7, 1, one, 2, two, 3, 1, 1),
        (2010, 7, 1, one, 3, None, 1, 0, 1),
        (2010, 7, 2, two, 3, None, 1, 0, 1),
    ]


def test_lap_records_compare_durations_and_keep_the_first_of_equals(spark):
    laps = ["10:00.000", "9:59.000", "9:59.000", "1:60.000", " 1:00.000", "\\N", None, "1:00.00"]
    results = [result(i, 1 + i % 2, 1, 1, "1", "0") | {"fastestLapTime": lap} for i, lap in enumerate(laps)]
    races = [race(1, 2011, 1) | {"circuitId": 5}, race(2, 2010, 9) | {"circuitId": 5}]
    t = tables(spark, races=races, drivers=[driver(1)], results=results)
    circuits = spark.createDataFrame([(6, "Other")], "circuitId bigint, name string")
    assert _rows(charts.circuit_lap_records(t, circuits)) == [(5, None, 599_000, 2010, 2, 1, "Ann Driver1")]


def _direct_ratings(rows, penalty):
    """The same model solved as one dense system."""
    units, settings = sorted({r[0] for r in rows}), sorted({r[1] for r in rows})
    x = np.zeros((len(rows), 1 + len(units) + len(settings)))
    for i, (unit, setting, _) in enumerate(rows):
        x[i, [0, 1 + units.index(unit), 1 + len(units) + settings.index(setting)]] = 1
    system = x.T @ x + penalty * np.diag([0.0] + [1.0] * (x.shape[1] - 1))
    solved = np.linalg.solve(system, x.T @ np.array([r[2] for r in rows]))
    return {unit: solved[0] + solved[1 + i] for i, unit in enumerate(units)}


@pytest.mark.parametrize("penalty", [0.5, 10.0])
def test_effects_equal_a_direct_solution(spark, penalty):
    rng = np.random.default_rng(5)
    rows = [(int(u), int(s), float(u % 3 + s % 5 + rng.normal())) for u, s in rng.integers(0, 12, (300, 2))]
    df = spark.createDataFrame([*rows, (None, 1, 1.0), (1, None, 1.0), (1, 1, None)], "u bigint, s bigint, v double")
    got = {r.u: r.rating for r in crossed_effects(df, "u", ["s"], "v", penalty).collect()}
    assert got == pytest.approx(_direct_ratings(rows, penalty), rel=1e-4)


def test_effects_of_nothing_and_of_level_scores(spark):
    empty = spark.createDataFrame([], "u bigint, s bigint, v double")
    assert crossed_effects(empty, "u", ["s"], "v", 1.0).collect() == []
    level = spark.createDataFrame([(1, 1, 0.5), (2, 1, 0.5)], "u bigint, s bigint, v double")
    assert [r.rating for r in crossed_effects(level, "u", ["s"], "v", 1.0).collect()] == pytest.approx([0.5, 0.5])


def test_ratings_tell_drivers_from_cars_and_ignore_repeats_and_scale(spark):
    # Driver 2 beats driver 1 in the weak car 8; driver 3 wins in the strong car 7.
    results, n = [], 0
    for r in range(1, 13):
        for driver_id, team, points in ((3, 7, 25), (1, 7 if r < 7 else 8, 18 if r < 7 else 4), (2, 8, 10)):
            n += 1
            results.append(result(n, r, driver_id, team, "1", str(points)))
    races = [race(r, 2010, r) for r in range(1, 14)]
    results.append(result(99, 13, 4, 7, "1", "0"))
    doubled = [r | {"points": str(2 * float(r["points"]))} for r in results]

    def rated(rows):
        t = tables(spark, races=races, drivers=[driver(i) for i in (1, 2)], results=rows)
        return {r.driverId: r for r in ratings.driver_car_ratings(t).collect()}

    got = rated(results)
    scores = [(r["driverId"], r["constructorId"], float(r["points"]) / 25) for r in results[:-1]]
    assert {k: r.rating for k, r in got.items()} == pytest.approx(_direct_ratings(scores, 10.0), rel=1e-3)
    assert got[2].rating > got[1].rating and got[3].driver is None and got[1].results == 12
    again = rated([*doubled, *doubled[:5]])
    assert {k: r.rating for k, r in again.items()} == pytest.approx({k: r.rating for k, r in got.items()})


def test_champions_under_other_scoring_systems(spark):
    places = {1: ["1", "1", "\\N"], 2: ["2", "2", "2"], 3: ["3", "11", "1"]}
    results = [
        result(10 * driver_id + i, i + 1, driver_id, 7, place, "3" if driver_id == 3 else "1")
        for driver_id, own in places.items()
        for i, place in enumerate(own)
    ]
    t = tables(spark, races=[_race(i, 1960, i) for i in (1, 2, 3)], drivers=[driver(1)], results=[*results, results[0]])
    one = "Ann Driver1"
    # Driver 2 has three second places; driver 1 two wins; the recorded points favour driver 3.
    assert _rows(championships.rescored_champions(t)) == [
        (1960, 1, 1950, 2, None, 18, 0, 3), (1960, 1, 1961, 1, one, 18, 2, 3), (1960, 1, 1991, 1, one, 20, 2, 3),
        (1960, 1, 2003, 2, None, 24, 0, 3), (1960, 1, 2010, 2, None, 54, 0, 3),
    ]


def test_unexplained_points_compare_standings_with_the_results_between(spark):
    results = [
        result(1, 1, 1, 7, "1", "10"), result(2, 2, 1, 7, "2", "6"), result(3, 3, 1, 7, "9", "abc"), result(4, 1, 2, 7, "2", "6"),
    ]
    standings = [
        # Driver 1 has no standing after race 2, and a sprint's 3 points after race 3.
        driver_standing(1, 1, 1, "10"), driver_standing(2, 3, 1, "19"), driver_standing(3, 3, 1, "\\N"),
        driver_standing(4, 1, 2, "6"), driver_standing(5, 2, 2, "5"), driver_standing(6, 99, 2, "50"),
    ]
    t = tables(
        spark, races=[_race(i, 1990, i) for i in (1, 2, 3)],
        results=[*results, results[2]], driver_standings=[*standings, standings[2]],
    )
    assert _rows(championships.unexplained_points(t)) == [
        (1990, 1, 2, 2, -1.0, 0.0, -1.0, 0), (1990, 1, 3, 1, 9.0, 6.0, 3.0, 2),
    ]


def test_unexplained_points_deal_long_files_to_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(grouping, "TASK_ROWS", 100)
    results = [result(i, i % 20, i, 7, "1", "10") for i in range(1000)]
    standings = [driver_standing(i, i % 20, i, "12") for i in range(1000)]
    t = tables(spark, races=[_race(i, 1990, i) for i in range(20)], results=results, driver_standings=standings)
    found = championships.unexplained_points(t)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"RepartitionByExpression \[raceId#\d+L, driverId#\d+L\], 21", plan)
    assert found.where("difference = 2 AND moved = 12").count() == 1000


def _chains(entries, root):
    """Group, steps and via of every driver by plain breadth-first search."""
    mates = {}
    for crew in entries.values():
        for one in crew:
            mates.setdefault(one, set()).update(crew - {one})

    def search(start):
        steps, queue = {start: 0}, [start]
        for one in queue:
            for other in mates[one] - steps.keys():
                steps[other] = steps[one] + 1
                queue.append(other)
        return steps

    groups = {}
    for one in sorted(mates):
        if one not in groups:
            groups.update(dict.fromkeys(search(one), one))
    steps = search(root) if root in mates else {}
    via = {one: min((m for m in mates[one] if steps[m] == n - 1), default=None) for one, n in steps.items()}
    return {(one, groups[one], steps.get(one), via.get(one)) for one in mates}


@pytest.mark.parametrize("root", [5, 40, 99])
def test_teammate_links_follow_chains_of_any_length(spark, root):
    # A chain of twelve drivers, a crew of four, a pair apart, a driver alone; driver 99 never raced.
    crews = [{i, i + 1} for i in range(1, 12)] + [{5, 20, 21, 22}, {22, 12}, {40, 41}, {50}]
    results = [result(100 * r + d, r, d, 7, "1", "1") for r, crew in enumerate(crews, 1) for d in crew]
    t = tables(
        spark, races=[_race(r, 2010, r) for r in range(1, len(crews) + 1)],
        results=[*results, results[0]], driver_standings=[driver_standing(1, 1, root, "9"), driver_standing(2, 1, 1, "3")],
    )
    found = {(r.driverId, r.group_id, r.steps, r.via) for r in duels.teammate_links(t).collect()}
    assert found == _chains(dict(enumerate(crews)), root)


def test_teammate_links_equal_a_plain_search_of_the_results(spark, sf001):
    entries = {}
    for row in jobs.enriched_results(spark, sf001).select("raceId", "constructorId", "driverId").collect():
        entries.setdefault((row[0], row[1]), set()).add(row[2])
    root = jobs.driver_career_totals(spark, sf001).where("rank = 1").first().driverId
    rows = jobs.teammate_links(spark, sf001).collect()
    assert {(r.driverId, r.group_id, r.steps, r.via) for r in rows} == _chains(entries, root)
    assert len(rows) == len({r.driverId for r in rows})
