"""Statistics by driver country.

A result's country is its driver's nationality mapped to a three-letter code
by exact match; unmapped nationalities are left out of every country table.
Everything here starts from results already summed per driver season
(`driver_seasons`), so the fact table is aggregated once, inside each task,
before any join to drivers; a season's distinct drivers are then simply its
driver-season rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import iso3_of, round_half_even
from pitwall.operators import best_row_per_group
from pitwall.plans.clean import clean_drivers
from pitwall.plans.model import driver_seasons, enriched_results
from pitwall.sources import Tables


def driver_country_codes(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each driver's country code; null when the nationality is unmapped."""
    return clean_drivers(t.drivers).select(
        "driverId", "nationality", iso3_of("nationality").alias("iso3")
    )


def results_with_country(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Enriched results that have a country code, with the code as iso3."""
    coded = enriched_results(t, p).withColumn("iso3", iso3_of("nationality"))
    return coded.where(F.col("iso3").isNotNull())


def seasons_with_country(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Driver seasons that have a country code, with the code as iso3."""
    coded = driver_seasons(t, p).withColumn("iso3", iso3_of("nationality"))
    return coded.where(F.col("iso3").isNotNull())


def _measures(drivers: Column) -> list[Column]:
    return [
        round_half_even(F.sum("points"), 1).alias("points"),
        F.sum("wins").alias("wins"),
        drivers.alias("drivers"),
        F.sum("podiums").alias("podiums"),
    ]


def country_stats_per_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Points (one decimal, halves to even), wins, distinct drivers and podiums
    per season and country code."""
    return seasons_with_country(t, p).groupBy("year", "iso3").agg(
        *_measures(F.count(F.lit(1)))
    )


def country_stats_total(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """The same measures per country over all selected seasons, recomputed
    from the rows (not added up from rounded seasons); a driver of several
    seasons counts once."""
    return seasons_with_country(t, p).groupBy("iso3").agg(*_measures(F.countDistinct("driverId")))


def country_stats_rollup(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per-season and all-season country statistics from one grouping-sets pass."""
    rows = seasons_with_country(t, p)
    grouped = rows.groupingSets([["year", "iso3"], ["iso3"]], "year", "iso3").agg(
        *_measures(F.countDistinct("driverId")), F.grouping("year").alias("_total")
    )
    return grouped.select(
        F.when(F.col("_total") == 1, F.lit("total")).otherwise(F.lit("season")).alias("level"),
        "year", "iso3", "points", "wins", "drivers", "podiums",
    )


def top_driver_per_country(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each country's driver name with most result points (unrounded).

    Grouped by name, so namesakes of one country merge; ties go to the name
    that sorts first. The pick is an aggregation, so a country with a great
    many drivers is combined inside each task rather than sorted in one.
    """
    per_driver = (
        seasons_with_country(t, p)
        .where(F.col("driver").isNotNull())
        .groupBy("iso3", "driver")
        .agg(F.sum("points").alias("points"))
    )
    return best_row_per_group(
        per_driver, ["iso3"], [("points", "desc"), ("driver", "asc")], ["driver", "points"]
    )


def approx_drivers_per_season(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Estimated distinct drivers with a result in each season.

    A HyperLogLog++ sketch (about 1% relative standard error) is merged per
    season from per-task partial sketches of the result rows.
    """
    return enriched_results(t, p).groupBy("year").agg(
        F.approx_count_distinct("driverId", 0.01).cast("double").alias("drivers_estimate")
    )


def approx_drivers_per_country(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Estimated distinct drivers per season and country code, by sketch."""
    return results_with_country(t, p).groupBy("year", "iso3").agg(
        F.approx_count_distinct("driverId", 0.01).cast("double").alias("drivers_estimate")
    )


def unmapped_nationalities(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Nationality values without a code, with the drivers and result rows they hide.

    Values are exact text, null being a value of its own.
    """
    codes = driver_country_codes(t, p).where(F.col("iso3").isNull())
    drivers = codes.groupBy("nationality").agg(F.count(F.lit(1)).alias("drivers"))
    results = (
        driver_seasons(t, p)
        .where(iso3_of("nationality").isNull())
        .groupBy(F.col("nationality").alias("_nat"))
        .agg(F.sum("entries").alias("results"))
    )
    joined = drivers.join(results, drivers["nationality"].eqNullSafe(results["_nat"]), "left")
    return joined.select(
        "nationality", "drivers", F.coalesce(F.col("results"), F.lit(0)).alias("results")
    )
