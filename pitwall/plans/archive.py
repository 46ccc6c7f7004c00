"""Load the raw fact tables: usable rows into typed tables, faulty rows apart.

A load has a number. Each of its tables is written once and becomes visible when
complete, so a load that stopped is simply run again with the same number: it
writes what is missing and leaves the rest. The faulty rows are written first,
and a fact table then takes every other row, so no id is in both.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitwall.functions import is_unreadable
from pitwall.plans.clean import clean_constructor_standings, clean_driver_standings, clean_results
from pitwall.sinks import append_batch, read_batch
from pitwall.sources import Tables

FAULTS = "faulty_rows"

_TYPED = {
    "results": clean_results,
    "driver_standings": clean_driver_standings,
    "constructor_standings": clean_constructor_standings,
}
_ROW_ID = {
    "results": "resultId",
    "driver_standings": "driverStandingsId",
    "constructor_standings": "constructorStandingsId",
}
# Ids that must be known, by reason, with the table that knows them.
_KNOWN_IN = {
    "unknown_race": ("raceId", "races"),
    "unknown_driver": ("driverId", "drivers"),
    "unknown_constructor": ("constructorId", "constructors"),
}
_REFERENCES = {
    "results": ("unknown_race", "unknown_driver", "unknown_constructor"),
    "driver_standings": ("unknown_race", "unknown_driver"),
    "constructor_standings": ("unknown_race", "unknown_constructor"),
}
# Text cells that must hold a number or a missing mark.
_NUMBERS = {
    "results": ("points", "position"),
    "driver_standings": ("points", "wins"),
    "constructor_standings": ("points", "position"),
}


def faulty_rows(t: Tables, fact: str) -> DataFrame:
    """Faults of one fact table: fact_table, row_id, reason, value and the raw row as JSON.

    A row is listed once for each reason that holds, and its copies are not
    listed again. Missing cells are no fault.
    """
    raw = t.get(fact)
    rows = raw.withColumn("_raw", F.struct(*raw.columns))
    faults = []
    for reason in _REFERENCES[fact]:
        column, table = _KNOWN_IN[reason]
        known = t.get(table).select(F.col(column).alias("_id"), F.lit(True).alias(f"_{reason}")).distinct()
        rows = rows.join(known, F.col(column) == F.col("_id"), "left").drop("_id")
        faults.append((reason, F.col(f"_{reason}").isNull(), F.col(column).cast("string")))
    faults += [(f"bad_{column}", is_unreadable(column), F.col(column)) for column in _NUMBERS[fact]]
    listed = F.array(*[F.when(bad, F.struct(F.lit(reason).alias("reason"), value.alias("value"))) for reason, bad, value in faults])
    faulty = rows.where(reduce(lambda a, b: a | b, [bad for _, bad, _ in faults])).select(
        F.col(_ROW_ID[fact]).alias("row_id"),
        F.explode(F.array_compact(listed)).alias("fault"),
        F.to_json("_raw").alias("row"),
    )
    once = faulty.groupBy("row_id", "fault.reason").agg(F.min(F.struct("fault.value", "row")).alias("first"))
    return once.select(F.lit(fact).alias("fact_table"), "row_id", "reason", "first.value", "first.row")


def accepted_rows(t: Tables, fact: str, faults: DataFrame) -> DataFrame:
    """The typed rows of one fact table that have no fault, one per row id."""
    row_id = _ROW_ID[fact]
    refused = faults.where(F.col("fact_table") == fact).select(F.col("row_id").alias(row_id)).distinct()
    return _TYPED[fact](t.get(fact)).join(refused, row_id, "left_anti").dropDuplicates([row_id])


def load_archive(t: Tables, folder: str, load: int = 0) -> DataFrame:
    """Load the three fact tables into `folder` under the number `load` and return its faults.

    Tables that this load has already written stay as they are. Read them with
    `loaded_table`.
    """
    found = reduce(DataFrame.unionByName, [faulty_rows(t, fact) for fact in _TYPED])
    append_batch(f"{folder}/{FAULTS}", found, load)
    faults = read_batch(t.results.sparkSession, f"{folder}/{FAULTS}", load)
    for fact in _TYPED:
        append_batch(f"{folder}/{fact}", accepted_rows(t, fact, faults), load)
    return faults


def loaded_table(t: Tables, folder: str, table: str, load: int = 0) -> DataFrame:
    """One table of a load: a fact table by its name, or `FAULTS`."""
    return read_batch(t.results.sparkSession, f"{folder}/{table}", load)
