"""Chart data on causes of retirement, circuits and title fights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators import asof_expand, best_row_per_group, top_k_per_group
from pitwall.plans.audits import race_winners
from pitwall.plans.clean import clean_drivers
from pitwall.plans.model import enriched_driver_standings, old_enough, selected_races
from pitwall.sources import Tables


def retirement_causes(t: Tables, status: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Results of each season by how they ended: Finished, Lapped, or the cause of failure.

    Repeated results count once. The category is null for an unknown status id.
    Results are counted per status id before the texts are joined.
    """
    races = selected_races(t, p).select("raceId", "year")
    born = clean_drivers(t.drivers).select("driverId", "birth_year")
    rows = t.results.select("resultId", "raceId", "driverId", "statusId").join(races, "raceId")
    rows = rows.join(born, "driverId", "left").where(old_enough(F.col("year"), F.col("birth_year"), p.min_age))
    counted = rows.select("resultId", "year", "statusId").distinct().groupBy("year", "statusId").count()
    text = F.col("status")
    category = F.when(text.rlike(r"\A\+[0-9]+ Laps?\z"), "Lapped").otherwise(text)
    named = counted.join(status.select("statusId", "status"), "statusId", "left")
    return named.groupBy("year", category.alias("category")).agg(F.sum("count").alias("results"))


def circuit_winners(t: Tables, circuits: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each driver's wins at each circuit, with the circuit's place on the map."""
    wins = race_winners(t, p).join(t.races.select("raceId", "circuitId"), "raceId")
    counted = wins.groupBy("circuitId", "driverId").agg(
        F.max("driver").alias("driver"), F.count(F.lit(1)).alias("wins")
    )
    places = circuits.select("circuitId", F.col("name").alias("circuit"), "country", "lat", "lng")
    return counted.join(places, "circuitId", "left").select(
        "circuitId", "circuit", "country", "lat", "lng", "driverId", "driver", "wins"
    )


# Minutes, seconds and thousandths, with nothing around them.
_LAP_TIME = r"\A([0-9]+):([0-5][0-9])\.([0-9]{3})\z"


def lap_milliseconds(c: str) -> Column:
    """A lap time such as 1:23.456 in milliseconds; null for any other text."""
    part = [F.regexp_extract(c, _LAP_TIME, i).try_cast("bigint") for i in (1, 2, 3)]
    return part[0] * 60_000 + part[1] * 1_000 + part[2]


def circuit_lap_records(t: Tables, circuits: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The fastest race lap at each circuit, who drove it and when.

    Times compare as durations. Of equal times the earlier race holds the record.
    """
    races = t.races.where(F.col("year").between(p.year_from, p.year_to)).select("raceId", "year", "round", "circuitId")
    drivers = clean_drivers(t.drivers).select("driverId", "driver", "birth_year")
    laps = (
        t.results.select("resultId", "raceId", "driverId", lap_milliseconds("fastestLapTime").alias("lap_ms"))
        .where(F.col("lap_ms").isNotNull())
        .join(races, "raceId")
        .join(drivers, "driverId", "left")
        .where(old_enough(F.col("year"), F.col("birth_year"), p.min_age))
    )
    records = best_row_per_group(
        laps,
        ["circuitId"],
        [("lap_ms", "asc"), ("year", "asc"), ("round", "asc"), ("resultId", "asc")],
        ["lap_ms", "year", "raceId", "driverId", "driver"],
    )
    names = circuits.select("circuitId", F.col("name").alias("circuit"))
    return records.join(names, "circuitId", "left").select(
        "circuitId", "circuit", "lap_ms", "year", "raceId", "driverId", "driver"
    )


def title_fight_gap(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Points between the leader and the runner-up of every championship after each round.

    A driver keeps their latest standing of the season, so early leavers stay in.
    Ties in points go to more wins, then to the smaller id.
    """
    series = t.races.select("raceId", "seriesId")
    season = ["year", "seriesId"]
    rows = best_row_per_group(
        enriched_driver_standings(t, p).join(series, "raceId"),
        [*season, "driverId", "round"],
        [("points", "desc"), ("wins", "desc"), ("driverStandingsId", "asc")],
        ["driver", "points", "wins"],
    )
    calendar = selected_races(t, p).join(series, "raceId").select(*season, "round").distinct()
    standings = asof_expand(rows, calendar, season, ["driverId"], "round", "round", "source_round")
    order = [F.desc("points"), F.desc("wins"), F.asc("driverId")]
    first = top_k_per_group(standings, [*season, "round"], order, 2)

    def of(rank: int, column: str, name: str):
        return F.max(F.when(F.col("rank") == rank, F.col(column))).alias(name)

    return (
        first.groupBy(*season, "round")
        .agg(
            of(1, "driverId", "leader_id"), of(1, "driver", "leader"), of(1, "points", "leader_points"),
            of(2, "driverId", "runner_up_id"), of(2, "driver", "runner_up"), of(2, "points", "runner_up_points"),
        )
        .withColumn("gap", F.col("leader_points") - F.col("runner_up_points"))
    )
