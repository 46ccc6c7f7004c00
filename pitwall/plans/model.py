"""The selected seasons and the three enriched fact tables.

Facts are restricted to the races of the season range with an inner join, so
Catalyst pushes the year filter into the races scan and can build a runtime
filter for the fact scan. Dimension joins are left joins: an unknown driver or
constructor keeps its fact row with null attributes. The minimum-age rule is
applied to results and driver standings, never to constructor standings, and
an unknown birth year passes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.plans.clean import (
    clean_constructor_standings,
    clean_driver_standings,
    clean_drivers,
    clean_results,
)
from pitwall.sources import Tables


def selected_races(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Races whose season lies in [year_from, year_to]; the name is kept as is."""
    return t.races.where(F.col("year").between(p.year_from, p.year_to)).select(
        "raceId", "year", "round", F.col("name").alias("race")
    )


def season_list(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Distinct seasons with at least one selected race, ascending."""
    return selected_races(t, p).select("year").distinct().orderBy("year")


def recent_seasons(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The `recent_seasons` latest selected seasons, ascending."""
    latest = season_list(t, p).orderBy(F.desc("year")).limit(p.recent_seasons)
    return latest.orderBy("year")


def season_calendar(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Distinct rounds of every selected season with the number of races in each."""
    return (
        selected_races(t, p)
        .groupBy("year", "round")
        .agg(F.count(F.lit(1)).alias("races"))
    )


def old_enough(year: Column, born: Column, min_age: int) -> Column:
    """The age rule: unknown birth year, or season year minus birth year >= min_age."""
    return born.isNull() | ((year - born) >= min_age)


def _results_with_drivers(t: Tables, p: Params) -> DataFrame:
    races = selected_races(t, p)
    drivers = clean_drivers(t.drivers).select("driverId", "driver", "nationality", "birth_year")
    return clean_results(t.results).join(races, "raceId").join(drivers, "driverId", "left")


def enriched_results(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned results of the selected seasons with race, driver and constructor
    attributes; rows of under-age drivers removed."""
    return t.shared_frame(("enriched_results", p), lambda: _enriched_results(t, p))


def _enriched_results(t: Tables, p: Params) -> DataFrame:
    constructors = t.constructors.select("constructorId", F.col("name").alias("constructor"))
    joined = _results_with_drivers(t, p).join(constructors, "constructorId", "left")
    return joined.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).select(
        "resultId", "raceId", "year", "round", "race", "driverId", "driver",
        "nationality", "birth_year", "constructorId", "constructor", "position", "points",
    )


def entry_seasons(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Race results summed per (year, driverId, constructorId): points, wins,
    podiums and entries (result rows, repeats included).

    Every analysis built on this asks for all of these sums, even if it shows
    one: otherwise Spark would drop the others and read the results once more.
    """

    def build() -> DataFrame:
        races = selected_races(t, p).select("raceId", "year")
        pos = F.col("position")
        sums = (
            clean_results(t.results)
            .join(races, "raceId")
            .groupBy("year", "driverId", "constructorId")
            .agg(
                F.sum("points").alias("points"),
                F.count_if(pos == 1).alias("wins"),
                F.count_if(pos.between(1, p.podium_max)).alias("podiums"),
                F.count(F.lit(1)).alias("entries"),
            )
        )
        return sums.where((F.col("points") + F.col("wins") + F.col("podiums") + F.col("entries")).isNotNull())

    return t.shared_frame(("entry_seasons", p), build, keep=True)


def driver_seasons(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Race results summed per (year, driverId), with the driver's attributes;
    driver seasons failing the age rule removed.

    The age rule and the driver's nationality and name only depend on the
    driver season, so results are aggregated (partially, inside each task)
    before the driver join, which then handles one row per driver season
    instead of one per result. Columns: year, driverId, driver, nationality,
    points, wins, podiums, entries (result rows, repeats included).
    """

    def build() -> DataFrame:
        sums = [F.sum(c).alias(c) for c in ("points", "wins", "podiums", "entries")]
        per_season = entry_seasons(t, p).groupBy("year", "driverId").agg(*sums)
        drivers = clean_drivers(t.drivers).select(
            F.col("driverId").alias("_id"), "driver", "nationality", "birth_year"
        )
        # Compared null-safe: a plain comparison would filter the results for some uses alone.
        joined = per_season.join(drivers, F.col("driverId").eqNullSafe(F.col("_id")), "left")
        return joined.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).select(
            "year", "driverId", "driver", "nationality", "points", "wins", "podiums", "entries"
        )

    return t.shared_frame(("driver_seasons", p), build, keep=True)


def race_wins(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Enriched results with position 1. The filter is pushed below the joins,
    so only winning rows are joined to races, drivers and constructors."""

    def build() -> DataFrame:
        return enriched_results(t, p).where(F.col("position") == 1)

    return t.shared_frame(("race_wins", p), build, keep=True)


def enriched_driver_standings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned driver standings of the selected seasons with year, round and
    driver name; rows of under-age drivers removed."""
    return t.shared_frame(("enriched_driver_standings", p), lambda: _enriched_driver_standings(t, p))


def _enriched_driver_standings(t: Tables, p: Params) -> DataFrame:
    races = selected_races(t, p).select("raceId", "year", "round")
    drivers = clean_drivers(t.drivers).select("driverId", "driver", "birth_year")
    joined = (
        clean_driver_standings(t.driver_standings)
        .join(races, "raceId")
        .join(drivers, "driverId", "left")
    )
    return joined.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).select(
        "driverStandingsId", "raceId", "year", "round", "driverId", "driver", "points", "wins",
    )


def enriched_constructor_standings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Cleaned constructor standings of the selected seasons with year, round
    and constructor name."""
    return t.shared_frame(
        ("enriched_constructor_standings", p), lambda: _enriched_constructor_standings(t, p)
    )


def _enriched_constructor_standings(t: Tables, p: Params) -> DataFrame:
    races = selected_races(t, p).select("raceId", "year", "round")
    constructors = t.constructors.select("constructorId", F.col("name").alias("constructor"))
    return (
        clean_constructor_standings(t.constructor_standings)
        .join(races, "raceId")
        .join(constructors, "constructorId", "left")
        .select(
            "constructorStandingsId", "raceId", "year", "round", "constructorId",
            "constructor", "points", "position",
        )
    )
