"""Championship standings rebuilt from race results.

A championship is one series in one year. These plans cover every season and
every driver, whatever the season range and the age rule of the analyses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import to_number
from pitwall.operators import asof_expand, deal_rows
from pitwall.plans.clean import clean_constructor_standings, clean_driver_standings, clean_drivers, dedup_results
from pitwall.sources import Tables

_SEASON = ["year", "seriesId"]

#: Points from first place down, by the first year of each scoring system.
SCORING_SYSTEMS = {
    1950: (8, 6, 4, 3, 2),
    1961: (9, 6, 4, 3, 2, 1),
    1991: (10, 6, 4, 3, 2, 1),
    2003: (10, 8, 6, 5, 4, 3, 2, 1),
    2010: (25, 18, 15, 12, 10, 8, 6, 4, 2, 1),
}


def _published_points(t: Tables) -> DataFrame:
    drivers = clean_driver_standings(t.driver_standings).select(
        "raceId", F.lit("driver").alias("kind"), F.col("driverId").alias("id"), "points"
    )
    constructors = clean_constructor_standings(t.constructor_standings).select(
        "raceId", F.lit("constructor").alias("kind"), F.col("constructorId").alias("id"), "points"
    )
    rows = drivers.unionByName(constructors)
    return rows.groupBy("raceId", "kind", "id").agg(F.max("points").alias("published_points"))


def standings_from_results(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Driver and constructor standings after every race, from results alone.

    One row per race with results and competitor seen in that championship up to
    the race's round: summed points, wins, and a position that level competitors
    share. `published_points` are those of the standings table, to compare. A
    competitor who stops racing keeps their totals in all later rounds. Results
    of unknown races are left out; unknown drivers and constructors count.

    Results are summed per round before anything is carried forward, so no task
    holds more than the rounds of one competitor or the competitors of one race.
    """
    races = t.races.select("raceId", "round", *_SEASON)
    results = dedup_results(t.results).join(races, "raceId")
    entry = F.explode(
        F.array(
            F.struct(F.lit("driver").alias("kind"), F.col("driverId").alias("id")),
            F.struct(F.lit("constructor").alias("kind"), F.col("constructorId").alias("id")),
        )
    )
    per_round = (
        results.select(*_SEASON, "round", "points", "position", entry.alias("entry"))
        .groupBy(*_SEASON, "round", "entry.kind", "entry.id")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
        .where(F.col("id").isNotNull())
    )
    so_far = Window.partitionBy(*_SEASON, "kind", "id").orderBy("round")
    totals = per_round.select(
        *_SEASON, "round", "kind", "id", F.sum("points").over(so_far).alias("points"), F.sum("wins").over(so_far).alias("wins")
    )
    held = races.join(t.results.select("raceId"), "raceId", "left_semi")
    standings = asof_expand(totals, held, _SEASON, ["kind", "id"], "round", "round", point_columns=["raceId"])
    best_first = Window.partitionBy("raceId", "kind").orderBy(F.desc("points"), F.desc("wins"))
    ranked = standings.withColumn("position", F.rank().over(best_first).cast("bigint"))
    return ranked.join(_published_points(t), ["raceId", "kind", "id"], "left").select(
        "raceId", "kind", "id", "points", "wins", "position", "published_points"
    )


def rescored_champions(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The champion of every championship under each scoring system.

    Every result counts in full; level drivers are told apart by wins, then by
    the smaller id. `recorded_id` is the champion by the recorded points. All
    totals come from one pass over the results, and each champion is the greatest
    (points, wins, id) of an aggregation, so no season is gathered in one task.
    """
    place = F.col("position")
    scores = {
        str(year): F.sum(F.coalesce(F.get(F.array(*map(F.lit, scale)), place - 1), F.lit(0)))
        for year, scale in SCORING_SYSTEMS.items()
    }
    totals = (
        dedup_results(t.results)
        .join(t.races.select("raceId", *_SEASON), "raceId")
        .groupBy(*_SEASON, "driverId")
        .agg(
            F.count_if(place == 1).alias("wins"),
            F.sum("points").alias("recorded"),
            *[score.alias(name) for name, score in scores.items()],
        )
    )

    def winner(points: str):
        return F.max(F.struct(F.col(points).alias("points"), "wins", (-F.col("driverId")).alias("minus_id")))

    best = totals.groupBy(*_SEASON).agg(winner("recorded").alias("recorded"), *[winner(name).alias(name) for name in scores])
    rows = F.array(*[F.struct(F.lit(int(name)).alias("system"), F.col(name).alias("best")) for name in scores])
    champions = best.select(*_SEASON, (-F.col("recorded.minus_id")).alias("recorded_id"), F.inline(rows)).select(
        *_SEASON, "system", (-F.col("best.minus_id")).alias("driverId"), "best.points", "best.wins", "recorded_id"
    )
    names = clean_drivers(t.drivers).select("driverId", "driver")
    return champions.join(names, "driverId", "left").select(
        *_SEASON, "system", "driverId", "driver", "points", "wins", "recorded_id"
    )


def unexplained_points(t: Tables, p: Params = DEFAULT_PARAMS, tolerance: float = 0.001) -> DataFrame:
    """Published driver standings that moved by more or less than the results since the last one.

    `moved` is the change since the driver's previous published standing in the
    championship, `scored` their result points since then, and `difference` what
    results do not explain, as after sprints and penalties. `bad_cells` counts
    missing or unreadable points cells among the rows compared. A driver's
    differences add up to their last published points minus their results.

    Results and standings are first summed per race and driver; running totals
    over those rows then give every interval without joining the two tables.
    """
    number = to_number("points")

    def cells(table: DataFrame, row_id: str, is_result: bool) -> DataFrame:
        return table.select(
            "raceId", "driverId", F.lit(is_result).alias("is_result"), F.col(row_id).alias("id"),
            F.coalesce(number, F.lit(0.0)).alias("points"), number.isNull().alias("bad"),
        )

    both = cells(t.results, "resultId", True).unionByName(cells(t.driver_standings, "driverStandingsId", False))
    # Copies of a row share its race and driver, so they meet in one task.
    once = deal_rows(both, ["raceId", "driverId"]).dropDuplicates(["raceId", "driverId", "is_result", "id"])
    result = F.col("is_result")
    per_race = once.groupBy("raceId", "driverId").agg(
        F.sum(F.when(result, F.col("points")).otherwise(0.0)).alias("scored"),
        F.max(F.when(~result, F.col("points"))).alias("published"),
        F.count_if(result & F.col("bad")).alias("bad_results"),
        F.count_if(~result & F.col("bad")).alias("bad_standings"),
    )
    in_order = Window.partitionBy(*_SEASON, "driverId").orderBy("round", "raceId")
    totals = per_race.join(t.races.select("raceId", "round", *_SEASON), "raceId").select(
        *_SEASON, "round", "raceId", "driverId", "published", "bad_standings",
        F.sum("scored").over(in_order).alias("scored"), F.sum("bad_results").over(in_order).alias("bad_results"),
    )

    def before(name: str):
        return F.coalesce(F.lag(name).over(in_order), F.lit(0))

    compared = totals.where(F.col("published").isNotNull()).select(
        *_SEASON, "raceId", "driverId",
        (F.col("published") - before("published")).alias("moved"),
        (F.col("scored") - before("scored")).alias("scored"),
        (F.col("bad_results") - before("bad_results") + F.col("bad_standings") + before("bad_standings")).alias("bad_cells"),
    )
    difference = F.col("moved") - F.col("scored")
    return compared.where(F.abs(difference) > tolerance).select(
        *_SEASON, "raceId", "driverId", "moved", "scored", difference.alias("difference"), "bad_cells"
    )
