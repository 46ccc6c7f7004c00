"""Comparisons of teammates: drivers who raced for the same constructor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators.links import connected_groups, fewest_steps
from pitwall.plans.clean import clean_drivers, clean_results
from pitwall.plans.drivers import driver_points_per_season
from pitwall.plans.model import enriched_results, old_enough, selected_races
from pitwall.session import stored
from pitwall.sources import Tables


def teammate_duels(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """How often each driver finished ahead of each teammate, per season and constructor.

    Two drivers are teammates in a race that both started for one constructor.
    A pair is listed once, with the smaller id as `driverId`. A finishing place
    is ahead of none; races where both have none, or the same one, count in
    `races` alone. A driver entered twice counts with the better place.

    Pairs are formed within a race's entries of one constructor, so a
    constructor of very many races is spread over them. The age rule holds for
    a driver's whole season and is applied to the counted pairs.
    """
    races = selected_races(t, p).select("raceId", "year")
    entries = (
        clean_results(t.results)
        .select("raceId", "constructorId", "driverId", "position")
        .join(races, "raceId")
        # The grouping and both sides of the join below keep this partitioning.
        .repartition("raceId", "constructorId")
        .groupBy("raceId", "constructorId", "driverId", "year")
        .agg(F.min("position").alias("place"))
    )
    others = entries.select(
        "raceId", "constructorId", F.col("driverId").alias("teammateId"), F.col("place").alias("other_place")
    )
    mine, theirs = F.col("place"), F.col("other_place")
    counted = (
        entries.join(others, ["raceId", "constructorId"])
        .where(F.col("driverId") < F.col("teammateId"))
        .groupBy("year", "constructorId", "driverId", "teammateId")
        .agg(
            F.count(F.lit(1)).alias("races"),
            F.count_if((mine < theirs) | (mine.isNotNull() & theirs.isNull())).alias("ahead"),
            F.count_if((theirs < mine) | (theirs.isNotNull() & mine.isNull())).alias("behind"),
        )
    )
    for driver_id, name in (("driverId", "driver"), ("teammateId", "teammate")):
        drivers = clean_drivers(t.drivers).select(F.col("driverId").alias(driver_id), F.col("driver").alias(name), "birth_year")
        counted = (
            counted.join(drivers, driver_id, "left")
            .where(old_enough(F.col("year"), F.col("birth_year"), p.min_age))
            .drop("birth_year")
        )
    return counted.select(
        "year", "constructorId", "driverId", "driver", "teammateId", "teammate", "races", "ahead", "behind"
    )


def _crews(t: Tables, p: Params) -> DataFrame:
    """Drivers who raced together: (node, group), one group per distinct set of drivers.

    The same drivers share a car line-up race after race, so telling crews apart
    by their members leaves far fewer rows than there are results. Crews of two
    are told apart by the ids themselves, larger ones also by 128 bits of hashes.
    """
    entries = enriched_results(t, p).select("raceId", "constructorId", "driverId")
    entries = entries.repartition("raceId", "constructorId").distinct()
    crew = entries.groupBy("raceId", "constructorId").agg(
        F.struct(
            F.count("*").alias("n"),
            F.min("driverId").alias("low"),
            F.max("driverId").alias("high"),
            F.bit_xor(F.xxhash64("driverId")).alias("mix"),
            F.bit_xor(F.xxhash64("driverId", F.lit(1))).alias("other_mix"),
        ).alias("group")
    )
    return entries.join(crew, ["raceId", "constructorId"]).select(F.col("driverId").alias("node"), "group").distinct()


def teammate_links(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """How many teammates apart each driver is from the one with most career points.

    Teammates raced for one constructor in the same race. `group_id` is the
    smallest driver id that a chain of teammates leads to; only drivers of one
    group can be compared through shared cars. `steps` and `via` (the teammate
    one step nearer, the smallest id of several) are null without such a chain.
    """
    crews = stored(_crews(t, p), "crews")
    best = driver_points_per_season(t, p).where(F.col("rank") == 1).select(F.col("driverId").alias("node"))
    steps = fewest_steps(crews, best.join(crews, "node", "left_semi"))
    names = clean_drivers(t.drivers).select(F.col("driverId").alias("node"), "driver")
    linked = connected_groups(crews).join(steps, "node", "left").join(names, "node", "left")
    return linked.select(F.col("node").alias("driverId"), "driver", F.col("first").alias("group_id"), "steps", "via")
