"""Typed, cleaned views of the raw tables.

A text cell that is null or contains the missing mark anywhere is missing.
Points and wins that cannot be read become 0; positions and birth years that
cannot be read become null. Row counts never change: exact repeats stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import birth_year, full_name, present_text, to_int, to_number


def _number_or_zero(c: str):
    return F.coalesce(to_number(c), F.lit(0.0))


def clean_results(results: DataFrame) -> DataFrame:
    """Results with numeric points (bad ones 0) and an int position (bad ones null)."""
    return results.select(
        "resultId",
        "raceId",
        "driverId",
        "constructorId",
        to_int("position").alias("position"),
        _number_or_zero("points").alias("points"),
        "positionOrder",
        "statusId",
    )


def dedup_results(results: DataFrame) -> DataFrame:
    """Cleaned results with one row per resultId.

    Rows sharing a resultId are copies, so any one may stand for them.
    """
    return clean_results(results).dropDuplicates(["resultId"])


def clean_drivers(drivers: DataFrame) -> DataFrame:
    """Drivers with missing cells nulled, a display name and a birth year."""
    forename = present_text("forename")
    surname = present_text("surname")
    return drivers.select(
        "driverId",
        forename.alias("forename"),
        surname.alias("surname"),
        full_name(forename, surname).alias("driver"),
        present_text("nationality").alias("nationality"),
        birth_year("dob").alias("birth_year"),
    )


def clean_driver_standings(driver_standings: DataFrame) -> DataFrame:
    """Driver standings with numeric points and whole wins, bad values 0."""
    wins = F.coalesce(to_number("wins").try_cast("bigint"), F.lit(0).cast("bigint"))
    return driver_standings.select(
        "driverStandingsId",
        "raceId",
        "driverId",
        _number_or_zero("points").alias("points"),
        wins.alias("wins"),
        "position",
    )


def clean_constructor_standings(constructor_standings: DataFrame) -> DataFrame:
    """Constructor standings with numeric points (bad 0) and int position (bad null)."""
    return constructor_standings.select(
        "constructorStandingsId",
        "raceId",
        "constructorId",
        _number_or_zero("points").alias("points"),
        to_int("position").alias("position"),
        "wins",
    )
