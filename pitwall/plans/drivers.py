"""Driver analyses from standings and results.

Season-end standings are running totals, so a driver's season total is the
row of their last race of the season, never a sum of rows. "Last" means the
highest raceId, which is how the report has always defined it; seasons whose
race ids do not follow round order are listed by `final_round_mismatch`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators import asof_expand, best_row_per_group, global_row_number, top_k, top_k_per_group
from pitwall.plans.clean import clean_driver_standings, clean_drivers, clean_results
from pitwall.plans.model import (
    enriched_driver_standings,
    old_enough,
    recent_seasons,
    season_calendar,
    selected_races,
)
from pitwall.sources import Tables


def final_driver_standings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each driver's standing after their highest raceId of every season.

    Several rows for that race: most points, then most wins. Rows without a
    driver have no season to end and are left out; joins on the driver would
    add that filter to some uses only, and each would then scan on its own.
    The age rule and the name depend on the driver season alone, so drivers are
    joined to one row per driver season, not to every standing.
    """

    def build() -> DataFrame:
        races = selected_races(t, p).select("raceId", "year")
        standings = clean_driver_standings(t.driver_standings).where(F.col("driverId").isNotNull())
        last = best_row_per_group(
            standings.join(races, "raceId"),
            ["year", "driverId"],
            [("raceId", "desc"), ("points", "desc"), ("wins", "desc"), ("driverStandingsId", "asc")],
            ["raceId", "points", "wins"],
        ).where(F.col("raceId").isNotNull())  # always so; with it, uses of names alone share the scan too
        drivers = clean_drivers(t.drivers).select("driverId", "driver", "birth_year")
        named = last.join(drivers, "driverId", "left")
        return named.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).select(
            "year", "driverId", "raceId", "driver", "points", "wins"
        )

    return t.shared_frame(("final_driver_standings", p), build, keep=True)


def _top_driver_ids(final: DataFrame, p: Params) -> DataFrame:
    totals = final.groupBy("driverId").agg(F.sum("points").alias("total"))
    return top_k(totals, [F.desc("total"), F.asc("driverId")], p.top_n)


def driver_points_per_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Season-end points by year of the top_n drivers by summed season-end points.

    Ties in the total go to the smaller driverId. The top list has at most
    top_n rows, so it is broadcast back to the season rows.
    """
    final = final_driver_standings(t, p)
    top = _top_driver_ids(final, p).select(F.col("rank").cast("int").alias("rank"), "driverId")
    return final.join(F.broadcast(top), "driverId").select(
        "rank", "driverId", "driver", "year", "points"
    )


def driver_label(driver: str = "driver", driver_id: str = "driverId"):
    """The name a report shows for a driver: full name, or the id as text."""
    return F.coalesce(F.col(driver), F.col(driver_id).cast("string"))


def top_drivers(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Distinct labels of the top drivers in order of their best rank.

    A namesake of a better-ranked driver adds no row.
    """
    ranked = driver_points_per_season(t, p).select("rank", driver_label().alias("driver"))
    best = ranked.groupBy("driver").agg(F.min("rank").alias("best"))
    return top_k(best, [F.asc("best")], p.top_n, "position").select(
        F.col("position").cast("int").alias("position"), "driver"
    )


def driver_career_totals(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every driver ranked by summed season-end points, ties to the smaller id."""
    totals = final_driver_standings(t, p).groupBy("driverId").agg(
        F.max("driver").alias("driver"),
        F.sum("points").alias("total"),
        F.count(F.lit(1)).alias("seasons"),
    )
    ranked = global_row_number(totals, [F.desc("total"), F.asc("driverId")])
    return ranked.select(F.col("rank").cast("bigint").alias("rank"), "driverId", "driver", "total", "seasons")


def season_champions(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each season's driver with most season-end points; ties to more wins,
    then the smaller driverId."""
    return best_row_per_group(
        final_driver_standings(t, p),
        ["year"],
        [("points", "desc"), ("wins", "desc"), ("driverId", "asc")],
        ["driverId", "driver", "points", "wins"],
    )


def _leaderboard_order():
    """Points first, ties to the smaller driverId; the rest only fixes the
    order of otherwise equal rows."""
    return [F.desc("points"), F.asc("driverId"), F.desc("wins"), F.asc("driverStandingsId")]


def race_top10_drivers(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The top_n standing rows after every selected race, by points then driverId.

    Exact repeats are kept, so one driver can fill two places.
    """
    ranked = top_k_per_group(
        enriched_driver_standings(t, p), ["raceId"], _leaderboard_order(), p.top_n
    )
    return ranked.select(
        "raceId", F.col("rank").cast("int").alias("rank"), "driverId", "driver", "points", "wins"
    )


def race_leaderboard_frames(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Top_n standings after every race of the recent seasons.

    A race without standings gives one row whose rank and standing columns are
    null. The recent seasons are at most `recent_seasons` rows and broadcast.
    """
    recent = F.broadcast(recent_seasons(t, p))
    races = selected_races(t, p).join(recent, "year", "left_semi")
    standings = enriched_driver_standings(t, p).join(recent, "year", "left_semi")
    ranked = top_k_per_group(standings, ["raceId"], _leaderboard_order(), p.top_n).select(
        "raceId", F.col("rank").cast("int").alias("rank"), "driverId", "driver", "points", "wins"
    )
    return races.join(ranked, "raceId", "left").select(
        "year", "round", "raceId", "race", "rank", "driverId", "driver", "points", "wins"
    )


def final_round_mismatch(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Driver seasons whose last standing by raceId differs from the last by round.

    Both "last" rows come out of one aggregation over the standings.
    """
    eds = enriched_driver_standings(t, p)
    by_id = F.max(F.struct("raceId", "points", "round")).alias("by_id")
    by_round = F.max(F.struct("round", "raceId", "points")).alias("by_round")
    both = eds.groupBy("year", "driverId").agg(by_id, by_round)
    return both.where(F.col("by_id.raceId") != F.col("by_round.raceId")).select(
        "year",
        "driverId",
        F.col("by_id.raceId").alias("by_id_race"),
        F.col("by_id.round").alias("by_id_round"),
        F.col("by_id.points").alias("by_id_points"),
        F.col("by_round.raceId").alias("by_round_race"),
        F.col("by_round.round").alias("by_round_round"),
        F.col("by_round.points").alias("by_round_points"),
    )


def driver_season_summary(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per season and driver, from race results: races, points, wins, podiums
    and best classified finish.

    Results are aggregated per driver season before the driver join (the age
    rule is per driver season), so the join never sees single results.
    """
    pos = F.col("position")
    races = selected_races(t, p).select("raceId", "year")
    per_season = (
        clean_results(t.results)
        .join(races, "raceId")
        .groupBy("year", "driverId")
        .agg(
            F.countDistinct("raceId").alias("races"),
            F.sum("points").alias("points"),
            F.count_if(pos == 1).alias("wins"),
            F.count_if(pos.between(1, p.podium_max)).alias("podiums"),
            F.min(pos).alias("best_position"),
        )
    )
    named = per_season.join(
        clean_drivers(t.drivers).select("driverId", "driver", "birth_year"), "driverId", "left"
    )
    return named.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age)).select(
        "year", "driverId", "driver", "races", "points", "wins", "podiums", "best_position"
    )


def points_reconciliation(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Season-end standing points beside summed race-result points per driver season."""
    standing = final_driver_standings(t, p).select(
        "year", "driverId", F.col("points").alias("standing_points")
    )
    result = driver_season_summary(t, p).select(
        "year", "driverId", F.col("points").alias("result_points")
    )
    both = standing.join(result, ["year", "driverId"], "full")
    return both.select(
        "year",
        "driverId",
        "standing_points",
        "result_points",
        (F.col("standing_points") - F.col("result_points")).alias("difference"),
    )


def busiest_driver(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The driver with most season-end standings, ties to the smaller id (one row)."""
    seasons = final_driver_standings(t, p).groupBy("driverId").agg(F.count(F.lit(1)).alias("n"))
    return top_k(seasons, [F.desc("n"), F.asc("driverId")], 1).select("driverId")


def driver_history(t: Tables, p: Params = DEFAULT_PARAMS, driver_id: int | None = None) -> DataFrame:
    """One driver's season-end standing and result totals in every season.

    Without `driver_id`, the driver with most season-end standings is taken.
    """
    standing, results = final_driver_standings(t, p), driver_season_summary(t, p)
    if driver_id is None:
        chosen = F.broadcast(busiest_driver(t, p))
        standing = standing.join(chosen, "driverId", "left_semi")
        results = results.join(chosen, "driverId", "left_semi")
    else:
        standing = standing.where(F.col("driverId") == int(driver_id))
        results = results.where(F.col("driverId") == int(driver_id))
    return _season_rows(standing, results)


def driver_histories(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The rows of `driver_history` for every driver."""
    return _season_rows(final_driver_standings(t, p), driver_season_summary(t, p))


def _season_rows(standing: DataFrame, results: DataFrame) -> DataFrame:
    standing = standing.select("year", "driverId", "points", "wins")
    results = results.select(
        "year", "driverId", "races", F.col("points").alias("result_points")
    )
    return standing.join(results, ["year", "driverId"], "full").select(
        "year", "driverId", "points", "wins", "races", "result_points"
    )


def _driver_round_rows(t: Tables, p: Params) -> DataFrame:
    """One standing per (year, driverId, round): most points, then most wins."""
    return best_row_per_group(
        enriched_driver_standings(t, p),
        ["year", "driverId", "round"],
        [("points", "desc"), ("wins", "desc"), ("driverStandingsId", "asc")],
        ["driver", "points", "wins"],
    )


def driver_rank_progression(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Round-by-round rank of each season's top_n drivers, for a driver
    rank-progression chart.

    A driver's final standing is their row at the highest round of the
    season; the season's top_n by final points (then wins, then the smaller
    id) are followed through every round of the calendar, carrying their
    latest standing forward (absent before their first). Rank within a round
    orders by points, then wins, then driverId.
    """
    rows = _driver_round_rows(t, p)
    final = best_row_per_group(rows, ["year", "driverId"], [("round", "desc")], ["points", "wins"])
    chosen = top_k_per_group(
        final, ["year"], [F.desc("points"), F.desc("wins"), F.asc("driverId")], p.top_n, "choice"
    ).select("year", "driverId")
    kept = rows.join(chosen, ["year", "driverId"], "left_semi")
    calendar = F.broadcast(season_calendar(t, p).select("year", "round"))
    snap = asof_expand(kept, calendar, ["year"], ["driverId"], "round", "round", "source_round")
    ranked = top_k_per_group(
        snap, ["year", "round"], [F.desc("points"), F.desc("wins"), F.asc("driverId")], p.top_n
    )
    return ranked.select(
        "year", "round", F.col("rank").cast("int").alias("rank"), "driverId", "driver", "points", "wins"
    )
