"""Data-quality reports over the raw and cleaned tables.

Each report is a small aggregate computed in one distributed pass per table;
none gathers rows on the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import is_missing, present_text, to_number
from pitwall.plans.clean import clean_drivers, clean_results
from pitwall.plans.model import old_enough, race_wins, selected_races
from pitwall.sources import Tables


def _selected_results_with_drivers(t: Tables, p: Params) -> DataFrame:
    races = selected_races(t, p).select("raceId", "year")
    drivers = clean_drivers(t.drivers).select("driverId", "driver", "birth_year")
    return clean_results(t.results).join(races, "raceId").join(drivers, "driverId", "left")


def age_filter_audit(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Selected-season result rows before and after the minimum-age rule, and
    how many pass only because the birth year is unknown."""
    rows = _selected_results_with_drivers(t, p)
    passes = old_enough(F.col("year"), F.col("birth_year"), p.min_age)
    return rows.agg(
        F.count(F.lit(1)).alias("before"),
        F.count_if(passes).alias("after"),
        F.count_if(F.col("birth_year").isNull()).alias("unknown_age"),
    )


def underage_results(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Result rows removed by the minimum-age rule, with the driver's age."""
    rows = _selected_results_with_drivers(t, p)
    age = F.col("year") - F.col("birth_year")
    return rows.where(age < p.min_age).select(
        "resultId", "raceId", "year", "driverId", "driver", age.alias("age"), "position", "points"
    )


def _invalid_date(c: str):
    return F.try_to_date(present_text(c), "yyyy-MM-dd").isNull()


# (table, column, reading): the coerced input columns and how each is read.
_COERCED = (
    ("results", "points", "number"),
    ("results", "position", "number"),
    ("driver_standings", "points", "number"),
    ("driver_standings", "wins", "number"),
    ("constructor_standings", "points", "number"),
    ("constructor_standings", "position", "number"),
    ("drivers", "dob", "date"),
)


def coercion_audit(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Per coerced column: cells missing, cells holding unreadable text, and the rest.

    One aggregation per table counts every column of that table at once.
    """
    parts = []
    for table in dict.fromkeys(tb for tb, _, _ in _COERCED):
        df = t.get(table)
        cols = [(c, how) for tb, c, how in _COERCED if tb == table]
        aggs = []
        for c, how in cols:
            bad = _invalid_date(c) if how == "date" else to_number(c).isNull()
            aggs += [
                F.count_if(is_missing(c)).alias(f"{c}__missing"),
                F.count_if(~is_missing(c) & bad).alias(f"{c}__invalid"),
            ]
        counted = df.agg(F.count(F.lit(1)).alias("_rows"), *aggs)
        per_column = [
            F.struct(
                F.lit(table).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col(f"{c}__missing").alias("missing"),
                F.col(f"{c}__invalid").alias("invalid"),
                (F.col("_rows") - F.col(f"{c}__missing") - F.col(f"{c}__invalid")).alias("valid"),
            )
            for c, _ in cols
        ]
        parts.append(counted.select(F.inline(F.array(*per_column))))
    return reduce(DataFrame.unionByName, parts)


# The natural key of each fact table.
_NATURAL_KEYS = (
    ("results", ("resultId",)),
    ("driver_standings", ("raceId", "driverId")),
    ("constructor_standings", ("raceId", "constructorId")),
)


def repeated_rows_report(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Rows, distinct rows and natural keys held by several distinct rows, per fact table.

    Distinct rows are grouped first (nulls compare equal in grouping), then
    grouped again by natural key, so no step joins or sorts whole tables.
    """
    parts = []
    for table, key in _NATURAL_KEYS:
        df = t.get(table)
        distinct = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_key = distinct.groupBy(*key).agg(
            F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
        )
        parts.append(
            per_key.agg(
                F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum("_distinct"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("_distinct") > 1).alias("repeated_keys"),
            ).select(F.lit(table).alias("fact_table"), "rows", "distinct_rows", "repeated_keys")
        )
    return reduce(DataFrame.unionByName, parts)


# (fact table, id column, dimension table, dimension key)
_REFERENCES = (
    ("results", "raceId", "races", "raceId"),
    ("results", "driverId", "drivers", "driverId"),
    ("results", "constructorId", "constructors", "constructorId"),
    ("driver_standings", "raceId", "races", "raceId"),
    ("driver_standings", "driverId", "drivers", "driverId"),
    ("constructor_standings", "raceId", "races", "raceId"),
    ("constructor_standings", "constructorId", "constructors", "constructorId"),
)


def orphan_references(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Fact rows (and distinct ids) whose id is missing from its dimension.

    Rows are counted per id first, so an id that very many rows share is one
    row in the join.
    """
    parts = []
    for fact, column, dim, key in _REFERENCES:
        ids = t.get(fact).groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
        known = t.get(dim).select(F.col(key).alias("_id"))
        orphans = ids.join(known, "_id", "left_anti")
        parts.append(
            orphans.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).alias("rows"), F.count("_id").alias("ids")
            ).select(F.lit(fact).alias("fact_table"), F.lit(column).alias("id_column"), "rows", "ids")
        )
    return reduce(DataFrame.unionByName, parts)


def races_without_standings(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Selected races lacking driver standings, constructor standings or both."""
    races = selected_races(t, p).select("raceId", "year", "round")
    with_driver = t.driver_standings.select("raceId").distinct().withColumn("_d", F.lit(True))
    with_cons = t.constructor_standings.select("raceId").distinct().withColumn("_c", F.lit(True))
    flagged = races.join(with_driver, "raceId", "left").join(with_cons, "raceId", "left")
    return flagged.where(F.col("_d").isNull() | F.col("_c").isNull()).select(
        "raceId",
        "year",
        "round",
        F.col("_d").isNull().alias("no_driver_rows"),
        F.col("_c").isNull().alias("no_constructor_rows"),
    )


def namesake_drivers(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Full names held by two or more driver ids, with those ids ascending."""
    named = clean_drivers(t.drivers).where(F.col("driver").isNotNull())
    return (
        named.groupBy("driver")
        .agg(F.count(F.lit(1)).alias("ids"), F.sort_array(F.collect_list("driverId")).alias("driver_ids"))
        .where(F.col("ids") > 1)
    )


def race_winners(t: Tables, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every classified winner of a selected race, one row per resultId."""
    winners = race_wins(t, p).dropDuplicates(["resultId"])
    return winners.select(
        "raceId", "year", "round", "race", "resultId", "driverId", "driver",
        "constructorId", "constructor", "points",
    )
