"""The chart report: nested one-row views of the analyses and the JSON document.

The flat analyses are the scalable outputs; nesting is a last step over
results that are already small (top-k lists, country codes, the chosen
constructors' rounds, the recent seasons' frames). Every map is built with
sorted keys and every list with an explicit order, so the document is the
same on every run. Year keys are ints here and text in JSON.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.operators import ordered_list, sorted_map
from pitwall.plans.constructors import (
    constructor_rank_progression,
    constructor_wins_per_season,
    share_wins,
    top_constructors,
)
from pitwall.plans.countries import country_stats_per_season, country_stats_total, top_driver_per_country
from pitwall.plans.drivers import driver_label, driver_points_per_season, race_leaderboard_frames, top_drivers
from pitwall.plans.model import recent_seasons, season_list
from pitwall.sources import Tables


def _year_list() -> Column:
    return F.sort_array(F.collect_list(F.col("year").cast("int")))


def years_array(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: the selected seasons as an ascending array."""
    return season_list(t, p).agg(_year_list().alias("years"))


def anim_years_array(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: the recent seasons as an ascending array."""
    return recent_seasons(t, p).agg(_year_list().alias("anim_years"))


def top_drivers_array(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: top driver labels, best first."""
    return top_drivers(t, p).agg(
        ordered_list([F.col("position")], F.col("driver")).alias("top_drivers")
    )


def driver_points_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: top driver label -> {year -> season-end points}.

    When two ranked drivers share a label, the lower-ranked one's series wins.
    """
    rows = driver_points_per_season(t, p).withColumn("label", driver_label())
    owner = rows.groupBy("label").agg(F.max("rank").alias("rank"))
    series = (
        rows.join(owner, ["label", "rank"])
        .groupBy("label")
        .agg(sorted_map(F.col("year").cast("int"), F.col("points")).alias("series"))
    )
    return series.agg(sorted_map(F.col("label"), F.col("series")).alias("driver_points_season"))


def top_constructors_array(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: top constructor names, best first."""
    return top_constructors(t, p).agg(
        ordered_list([F.col("rank")], F.col("constructor")).alias("top_constructors")
    )


def constructor_wins(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: top constructor name -> {year -> wins}, winless years absent."""
    series = constructor_wins_per_season(t, p).groupBy("constructor").agg(
        sorted_map(F.col("year").cast("int"), F.col("wins")).alias("series")
    )
    return series.agg(sorted_map(F.col("constructor"), F.col("series")).alias("constructor_wins"))


def _stats_struct() -> Column:
    """Aggregate: the four country maps of a group of country rows.

    Wins and podiums keep only codes with a count above zero.
    """
    return F.struct(
        sorted_map(F.col("iso3"), F.col("points")).alias("points"),
        sorted_map(F.col("iso3"), F.col("wins")).alias("wins"),
        sorted_map(F.col("iso3"), F.col("drivers")).alias("drivers"),
        sorted_map(F.col("iso3"), F.col("podiums")).alias("podiums"),
    )


def _drop_zero_counts(stats: Column) -> Column:
    return F.struct(
        stats["points"].alias("points"),
        F.map_filter(stats["wins"], lambda k, v: v > 0).alias("wins"),
        stats["drivers"].alias("drivers"),
        F.map_filter(stats["podiums"], lambda k, v: v > 0).alias("podiums"),
    )


def choropleth_data(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: season -> the four country maps of that season.

    Every selected season has an entry; a season without mapped results has
    four empty maps.
    """
    per_year = country_stats_per_season(t, p).groupBy("year").agg(
        _drop_zero_counts(_stats_struct()).alias("stats")
    )
    filled = season_list(t, p).join(per_year, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(
            F.col("stats"),
            F.struct(
                F.create_map().cast("map<string,double>").alias("points"),
                F.create_map().cast("map<string,bigint>").alias("wins"),
                F.create_map().cast("map<string,bigint>").alias("drivers"),
                F.create_map().cast("map<string,bigint>").alias("podiums"),
            ),
        ).alias("stats"),
    )
    return filled.agg(sorted_map(F.col("year"), F.col("stats")).alias("choropleth_data"))


def choropleth_total(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: the four country maps over all selected seasons."""
    return country_stats_total(t, p).agg(_drop_zero_counts(_stats_struct()).alias("choropleth_total"))


def choropleth_top_driver(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: country code -> its best driver name and unrounded points."""
    best = top_driver_per_country(t, p)
    return best.agg(
        sorted_map(F.col("iso3"), F.struct("driver", "points")).alias("choropleth_top_driver")
    )


def bump_data(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: season -> constructor ranks by round, ordered by round then rank.

    A season without constructor standings maps to an empty list.
    """
    entry = F.struct("constructor", "round", "rank", "points")
    per_year = constructor_rank_progression(t, p).groupBy("year").agg(
        ordered_list([F.col("round"), F.col("rank")], entry).alias("ranks")
    )
    filled = season_list(t, p).join(per_year, "year", "left").select(
        F.col("year").cast("int").alias("year"),
        F.coalesce(
            F.col("ranks"),
            F.array().cast("array<struct<constructor:string,round:int,rank:int,points:double>>"),
        ).alias("ranks"),
    )
    return filled.agg(sorted_map(F.col("year"), F.col("ranks")).alias("bump_data"))


def animation_data(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row: recent season -> race frames in round then raceId order, each
    with the top standings after that race (empty for a race without any)."""
    rows = race_leaderboard_frames(t, p)
    standing = F.struct("driver", "points", "wins")
    frames = rows.groupBy("year", "round", "raceId", "race").agg(
        F.coalesce(
            F.filter(
                ordered_list([F.col("rank")], F.when(F.col("rank").isNotNull(), standing)),
                lambda x: x.isNotNull(),
            ),
            F.array().cast("array<struct<driver:string,points:double,wins:bigint>>"),
        ).alias("standings")
    )
    frame = F.struct(F.col("round"), F.col("race"), F.col("standings"))
    per_year = frames.groupBy("year").agg(
        ordered_list([F.col("round"), F.col("raceId")], frame).alias("frames")
    )
    return per_year.agg(
        sorted_map(F.col("year").cast("int"), F.col("frames")).alias("animation_data")
    )


def _json(df: DataFrame, key: str, order: int) -> DataFrame:
    return df.select(
        F.lit(order).alias("_order"),
        F.lit(key).alias("_key"),
        F.to_json(F.col(key), {"ignoreNullFields": "false"}).alias("_json"),
    )


def report_parts(t: Tables, p: Params = DEFAULT_PARAMS) -> list[tuple[str, DataFrame]]:
    """The twelve report keys, in document order, each a one-row DataFrame."""
    share_wins(t, p)
    years = years_array(t, p)
    return [
        ("years", years),
        ("top_drivers", top_drivers_array(t, p)),
        ("driver_points_season", driver_points_season(t, p)),
        ("top_constructors", top_constructors_array(t, p)),
        ("constructor_wins", constructor_wins(t, p)),
        ("choropleth_data", choropleth_data(t, p)),
        ("choropleth_total", choropleth_total(t, p)),
        ("choropleth_top_driver", choropleth_top_driver(t, p)),
        ("bump_data", bump_data(t, p)),
        ("bump_years", years.select(F.col("years").alias("bump_years"))),
        ("animation_data", animation_data(t, p)),
        ("anim_years", anim_years_array(t, p)),
    ]


def report_document(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row, one column `document`: the report as a JSON object text.

    Each key's value is serialised by Spark's JSON writer (nulls written,
    non-ASCII unescaped); the twelve one-row parts are unioned and folded into
    one object in key order, which needs no join between them. The parts
    share their intermediates as the same DataFrames, so Spark computes each
    shared exchange once; pass `t.for_many_analyses()` to also keep them
    persisted, and `release()` it afterwards.
    """
    parts = [_json(df, key, i) for i, (key, df) in enumerate(report_parts(t, p))]
    pieces = reduce(DataFrame.unionByName, parts)
    members = F.transform(
        F.array_sort(F.collect_list(F.struct("_order", "_key", "_json"))),
        lambda x: F.concat(F.lit('"'), x["_key"], F.lit('":'), x["_json"]),
    )
    return pieces.agg(members.alias("_members")).select(
        F.concat(F.lit("{"), F.array_join(F.col("_members"), ","), F.lit("}")).alias("document")
    )
