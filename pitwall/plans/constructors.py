"""Constructor analyses: wins, season-end standings and rank progression.

Wins are counted from race results by constructor name, so two ids sharing a
name add up. Standings analyses work per constructor id and take "last" as
the highest round of the season.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators import asof_expand, best_row_per_group, top_k, top_k_per_group
from pitwall.plans.clean import clean_drivers, clean_results
from pitwall.plans.model import (
    enriched_constructor_standings,
    entry_seasons,
    old_enough,
    race_wins,
    season_calendar,
    selected_races,
)
from pitwall.sources import Tables


def _wins_by_name(t: Tables, p: Params) -> DataFrame:
    return t.shared_frame(("wins_by_name", p), lambda: _count_wins(t, p))


def _count_wins(t: Tables, p: Params) -> DataFrame:
    wins = race_wins(t, p).where(F.col("constructor").isNotNull())
    return wins.groupBy("year", "constructor").agg(F.count(F.lit(1)).alias("wins"))


def share_wins(t: Tables, p: Params) -> None:
    """Let the wins of these tables come from the sums that the country statistics use.

    On their own, wins are counted from the winning rows alone, which is faster.
    """

    def build() -> DataFrame:
        drivers = clean_drivers(t.drivers).select("driverId", "birth_year")
        names = t.constructors.select(F.col("constructorId").alias("_id"), F.col("name").alias("constructor"))
        wins = entry_seasons(t, p).where(F.col("wins") > 0).join(drivers, "driverId", "left")
        wins = wins.where(old_enough(F.col("year"), F.col("birth_year"), p.min_age))
        # Compared null-safe: a plain comparison would filter the results for this use alone.
        named = wins.join(names, F.col("constructorId").eqNullSafe(F.col("_id"))).where(F.col("constructor").isNotNull())
        return named.groupBy("year", "constructor").agg(F.sum("wins").alias("wins"))

    t.shared_frame(("wins_by_name", p), build)


def constructor_wins_by_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Race wins per season and constructor name, for every name with a win."""
    return _wins_by_name(t, p)


def _top_constructors(per_season: DataFrame, p: Params) -> DataFrame:
    totals = per_season.groupBy("constructor").agg(F.sum("wins").alias("wins"))
    return top_k(totals, [F.desc("wins"), F.asc("constructor")], p.top_n).select(
        F.col("rank").cast("int").alias("rank"), "constructor", "wins"
    )


def top_constructors(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The top_n constructor names by total wins; ties to the first name by code point."""
    return _top_constructors(_wins_by_name(t, p), p)


def constructor_wins_per_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Wins by year of the top_n constructor names; winless years are absent."""
    per_season = _wins_by_name(t, p)
    # The top list has at most top_n rows, so broadcasting it is bounded.
    top = F.broadcast(_top_constructors(per_season, p).select("rank", "constructor"))
    return per_season.join(top, "constructor").select("rank", "constructor", "year", "wins")


def constructor_points_per_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per season and constructor id: result points, wins and distinct drivers.

    Results are first summed per (season, constructor, driver), inside each
    task for a busy constructor, and only those sums meet the driver table
    for the age rule; each remaining row is then one distinct driver.
    """
    races = selected_races(t, p).select("raceId", "year")
    per_driver = (
        clean_results(t.results)
        .join(races, "raceId")
        .groupBy("year", "constructorId", "driverId")
        .agg(F.sum("points").alias("points"), F.count_if(F.col("position") == 1).alias("wins"))
    )
    born = clean_drivers(t.drivers).select("driverId", "birth_year")
    eligible = per_driver.join(born, "driverId", "left").where(
        old_enough(F.col("year"), F.col("birth_year"), p.min_age)
    )
    per_constructor = eligible.groupBy("year", "constructorId").agg(
        F.sum("points").alias("points"),
        F.sum("wins").alias("wins"),
        F.count(F.lit(1)).alias("drivers"),
    )
    names = t.constructors.select("constructorId", F.col("name").alias("constructor"))
    return per_constructor.join(names, "constructorId", "left").select(
        "year", "constructorId", "constructor", "points", "wins", "drivers"
    )


def _round_rows(t: Tables, p: Params) -> DataFrame:
    """One standing per (year, constructorId, round): most points, then the
    smaller position. Rows without a constructor are left out here, so that all
    uses share one scan."""

    def build() -> DataFrame:
        return best_row_per_group(
            enriched_constructor_standings(t, p).where(F.col("constructorId").isNotNull()),
            ["year", "constructorId", "round"],
            [("points", "desc"), ("position", "asc"), ("constructorStandingsId", "asc")],
            ["points", "position"],
        )

    return t.shared_frame(("constructor_round_rows", p), build, keep=True)


def _final_rows(round_rows: DataFrame) -> DataFrame:
    return best_row_per_group(
        round_rows, ["year", "constructorId"], [("round", "desc")], ["round", "points", "position"]
    )


def final_constructor_standings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each constructor's standing at its highest round of every season.

    Several rows at that round: most points, then the smaller position.
    """
    final = _final_rows(_round_rows(t, p))
    names = t.constructors.select("constructorId", F.col("name").alias("constructor"))
    return final.join(names, "constructorId", "left").select(
        "year", "constructorId", "round", "constructor", "points", "position"
    )


def _season_choice(final: DataFrame, p: Params) -> DataFrame:
    """The top_n constructors of each season by final position, or by final
    points when no final row of the season has a position."""
    has_position = final.groupBy("year").agg(
        (F.count("position") > 0).alias("has_position")
    )
    flagged = final.join(has_position, "year")
    order = [
        F.when(F.col("has_position"), F.col("position")).asc_nulls_last(),
        F.when(~F.col("has_position"), F.col("points")).desc_nulls_last(),
        F.asc("constructorId"),
    ]
    return top_k_per_group(flagged, ["year"], order, p.top_n, "choice").select(
        "year", F.col("choice").cast("int").alias("choice"), "constructorId", "position", "points"
    )


def season_top_constructors(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each season's top_n constructors by final position (points do not break
    ties), or by final points when the season has no positions."""
    return _season_choice(_final_rows(_round_rows(t, p)), p)


def season_rounds(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The (year, round) calendar of the selected seasons, marked for broadcast.

    It has one row per season and round, so its size is bounded by the season
    range times the rounds of a season. Broadcasting it keeps the as-of range
    join from shuffling on the season alone, which would leave one task per
    season whatever the cluster size.
    """
    return F.broadcast(season_calendar(t, p).select("year", "round"))


def _calendar(t: Tables, p: Params) -> DataFrame:
    return season_rounds(t, p)


def constructor_standings_asof(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """For every round of each season, every constructor's latest standing at
    or before it, whole row carried (null position included)."""
    snap = asof_expand(
        _round_rows(t, p), _calendar(t, p), ["year"], ["constructorId"], "round", "round",
        "source_round",
    )
    return snap.select("year", "round", "constructorId", "source_round", "points", "position")


def constructor_rank_progression(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Round-by-round rank of each season's chosen top_n constructors.

    The choice is cut before the as-of expansion, so at most top_n rows per
    round are expanded and ranked. Rank orders by position (nulls last), then
    points, then id; nameless constructors are dropped after ranking.
    """
    rows = _round_rows(t, p)
    chosen = _season_choice(_final_rows(rows), p).select("year", "constructorId")
    kept = rows.join(chosen, ["year", "constructorId"], "left_semi")
    snap = asof_expand(kept, _calendar(t, p), ["year"], ["constructorId"], "round", "round", "source_round")
    order = [F.asc_nulls_last("position"), F.desc("points"), F.asc("constructorId")]
    ranked = top_k_per_group(snap, ["year", "round"], order, p.top_n)
    names = t.constructors.select("constructorId", F.col("name").alias("constructor"))
    return (
        ranked.join(names, "constructorId", "left")
        .where(F.col("constructor").isNotNull())
        .select(
            "year", "round", F.col("rank").cast("int").alias("rank"), "constructorId",
            "constructor", "points",
        )
    )
