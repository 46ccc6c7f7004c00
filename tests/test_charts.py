"""Chart data on hand-built rows with worked answers."""

from __future__ import annotations

from pitwall.plans import charts, constructors
from tests.builders import constructor, driver, driver_standing, race, result, tables


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_retirement_causes(spark):
    ended = {1: 1, 2: 2, 3: 3, 4: 4, 5: 9}
    results = [result(i, 1, i, 1, str(i), "0") | {"statusId": s} for i, s in ended.items()]
    t = tables(spark, races=[race(1, 2010, 1)], drivers=[driver(i) for i in ended], results=[*results, results[0]])
    texts = [(1, "Finished"), (2, "+1 Lap"), (3, "+12 Laps"), (4, "+1 lap")]
    got = charts.retirement_causes(t, spark.createDataFrame(texts, "statusId bigint, status string"))
    assert _rows(got) == sorted(
        [(2010, "Finished", 1), (2010, "Lapped", 2), (2010, "+1 lap", 1), (2010, None, 1)], key=str
    )


def test_circuit_winners(spark):
    races = [race(i, 2010, i) | {"circuitId": c} for i, c in ((1, 7), (2, 7), (3, 8))]
    wins = [result(i, i, 1, 1, "1", "25") for i in (1, 2, 3)]
    t = tables(spark, races=races, drivers=[driver(1)], constructors=[constructor(1)], results=[*wins, wins[0]])
    circuits = spark.createDataFrame(
        [(7, "Ring", "Austria", 1.5, 2.5)], "circuitId bigint, name string, country string, lat double, lng double"
    )
    assert _rows(charts.circuit_winners(t, circuits)) == [
        (7, "Ring", "Austria", 1.5, 2.5, 1, "Ann Driver1", 2),
        (8, None, None, None, None, 1, "Ann Driver1", 1),
    ]


def test_title_fight_gap_carries_standings_within_a_championship(spark):
    races = [race(i, 2010, r) | {"seriesId": s} for i, r, s in ((1, 1, 5), (2, 2, 5), (3, 3, 5), (4, 1, 6))]
    t = tables(
        spark,
        races=races,
        drivers=[driver(i) for i in (1, 2, 3)],
        driver_standings=[
            driver_standing(1, 1, 1, "25"),
            driver_standing(2, 1, 2, "18"),
            driver_standing(3, 2, 2, "43"),
            driver_standing(4, 4, 3, "10"),
        ],
    )
    names = {i: f"Ann Driver{i}" for i in (1, 2, 3)}
    assert _rows(charts.title_fight_gap(t)) == [
        (2010, 5, 1, 1, names[1], 25.0, 2, names[2], 18.0, 7.0),
        (2010, 5, 2, 2, names[2], 43.0, 1, names[1], 25.0, 18.0),
        (2010, 5, 3, 2, names[2], 43.0, 1, names[1], 25.0, 18.0),
        (2010, 6, 1, 3, names[3], 10.0, None, None, None, None),
    ]


def test_constructor_wins_by_season_counts_names(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2010, 2), race(3, 2011, 1)],
        drivers=[driver(1)],
        constructors=[constructor(1, "Red"), constructor(2, "Red"), constructor(3, "Blue")],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 1, 2, "1", "25"), result(3, 3, 1, 3, "1", "25")],
    )
    got = constructors.constructor_wins_by_season(t).select("year", "constructor", "wins")
    assert _rows(got) == [(2010, "Red", 2), (2011, "Blue", 1)]
