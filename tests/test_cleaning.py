"""Lenient typing of raw cells: missing marks, bad numbers and bad dates."""

from __future__ import annotations

from pitwall.functions.columns import to_int, to_number
from pitwall.plans.clean import clean_constructor_standings, clean_driver_standings, clean_drivers, clean_results
from pitwall.plans.model import selected_races
from tests.builders import constructor_standing, driver, driver_standing, race, result, tables


def test_points_and_positions_are_coerced(spark):
    # Made-up raw cells, one per kind of damage found in exports.
    cells = ["\\N", "abc", "NaN", "4.5", "", None, "Infinity", "x\\Ny", "25"]
    rows = [result(i, 1, 1, 1, position="\\N" if i % 2 else str(i), points=c) for i, c in enumerate(cells)]
    t = tables(spark, results=rows)
    got = {r.resultId: (r.points, r.position) for r in clean_results(t.results).collect()}
    assert [got[i][0] for i in range(len(cells))] == [0.0, 0.0, 0.0, 4.5, 0.0, 0.0, 0.0, 0.0, 25.0]
    assert got[1][1] is None and got[2][1] == 2


def test_repeated_rows_stay(spark):
    t = tables(spark, results=[result(1, 1, 1, 1, "1", "25")] * 3)
    assert clean_results(t.results).count() == 3


def test_sentinel_inside_a_name_nulls_it_and_the_full_name(spark):
    t = tables(spark, drivers=[driver(1, surname="x\\Ny"), driver(2, forename="\\N"), driver(3, forename="Zoë")])
    got = {r.driverId: r for r in clean_drivers(t.drivers).collect()}
    assert got[1].surname is None and got[1].driver is None
    assert got[2].forename is None and got[2].driver is None
    assert got[3].driver == "Zoë Driver3"


def test_birth_year_reads_only_valid_dates(spark):
    dobs = {1: "1990-02-03", 2: "\\N", 3: "unknown", 4: "", 5: None, 6: "1990-13-01", 7: " British"}
    t = tables(spark, drivers=[driver(i, dob=d) for i, d in dobs.items()])
    got = {r.driverId: r.birth_year for r in clean_drivers(t.drivers).collect()}
    assert got == {1: 1990, 2: None, 3: None, 4: None, 5: None, 6: None, 7: None}


def test_nationality_kept_exactly(spark):
    t = tables(spark, drivers=[driver(1, nationality=" Italian"), driver(2, nationality="british")])
    got = {r.driverId: r.nationality for r in clean_drivers(t.drivers).collect()}
    assert got == {1: " Italian", 2: "british"}


def test_standings_wins_and_points(spark):
    rows = [
        driver_standing(1, 1, 1, "NaN", wins="x"),
        driver_standing(2, 1, 2, "12.5", wins="3"),
        driver_standing(3, 1, 3, "abc", wins=""),
    ]
    t = tables(spark, driver_standings=rows)
    got = {r.driverStandingsId: (r.points, r.wins) for r in clean_driver_standings(t.driver_standings).collect()}
    assert got == {1: (0.0, 0), 2: (12.5, 3), 3: (0.0, 0)}


def test_constructor_position_null_when_unreadable(spark):
    rows = [constructor_standing(1, 1, 1, "\\N", "\\N"), constructor_standing(2, 1, 2, "7", "2")]
    t = tables(spark, constructor_standings=rows)
    got = {r.constructorStandingsId: (r.points, r.position) for r in clean_constructor_standings(t.constructor_standings).collect()}
    assert got == {1: (0.0, None), 2: (7.0, 2)}


def test_season_range_is_inclusive(spark):
    t = tables(spark, races=[race(1, 1999, 1), race(2, 2000, 1), race(3, 2024, 1), race(4, 2025, 1)])
    assert sorted(r.year for r in selected_races(t).collect()) == [2000, 2024]


def test_only_decimal_numbers_are_read(spark):
    cells = ["12d", "5F", "0x1p3", "1e2", "-3", "1.5", " 7 ", ".5", "1.", "e3", "Infinity"]
    df = spark.createDataFrame([(c,) for c in cells], "cell string")
    got = {r.cell: (r.number, r.whole) for r in df.select("cell", to_number("cell").alias("number"), to_int("cell").alias("whole")).collect()}
    assert got == {
        "12d": (None, None), "5F": (None, None), "0x1p3": (None, None), "1e2": (100.0, 100), "-3": (-3.0, -3),
        "1.5": (1.5, None), " 7 ": (7.0, 7), ".5": (0.5, None), "1.": (1.0, 1), "e3": (None, None),
        "Infinity": (None, None),
    }
