"""Ratings of drivers apart from their cars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators.effects import crossed_effects
from pitwall.plans.clean import clean_drivers, clean_results
from pitwall.plans.model import old_enough, selected_races
from pitwall.sources import Tables

#: How strongly driver and car values are drawn towards 0: a driver needs about
#: this many results before their own value outweighs the average.
PENALTY = 10.0


def race_scores(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each result's points as a share of the most points of its race.

    Repeated results count once. Races in which nobody scored are left out.
    """
    races = selected_races(t, p).select("raceId", "year")
    drivers = clean_drivers(t.drivers).select("driverId", "birth_year")
    rows = (
        clean_results(t.results)
        .select("resultId", "raceId", "driverId", "constructorId", "points")
        .join(races, "raceId")
        .join(drivers, "driverId", "left")
        .where(old_enough(F.col("year"), F.col("birth_year"), p.min_age))
        # One shuffle serves both the removal of copies and the best of each race.
        .repartition("raceId")
        .dropDuplicates(["raceId", "resultId"])
    )
    most = F.max("points").over(Window.partitionBy("raceId"))
    return (
        rows.withColumn("most", most)
        .where(F.col("most") > 0)
        .select("driverId", "year", "constructorId", (F.col("points") / F.col("most")).alias("score"))
    )


def driver_car_ratings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Rate drivers by the score expected of them in an average car.

    A car is a constructor in one season. A result's score is modelled as base +
    driver value + car value by penalised least squares, so that teammates and
    drivers who changed teams tell the two apart. `results` is the number of
    scores behind a rating.
    """
    rated = crossed_effects(race_scores(t, p), "driverId", ["year", "constructorId"], "score", PENALTY)
    names = clean_drivers(t.drivers).select("driverId", "driver")
    return rated.join(names, "driverId", "left").select(
        "driverId", "driver", F.col("observations").alias("results"), "rating"
    )
