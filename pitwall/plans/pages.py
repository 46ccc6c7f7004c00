"""One page of data per driver, for websites that load a single career on demand."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import iso3_of
from pitwall.plans.charts import circuit_winners
from pitwall.plans.clean import clean_drivers
from pitwall.plans.drivers import driver_histories
from pitwall.plans.model import enriched_results
from pitwall.sources import Tables

#: How many neighbouring driver ids share a folder of pages.
SHELF_IDS = 100


def _listed(rows: DataFrame, name: str, order: list[Column], fields: list[str]) -> DataFrame:
    """Per driver, one list of `fields` in ascending `order`: driverId, `name`."""
    keys = F.struct(*[key.alias(f"k{i}") for i, key in enumerate(order)]).alias("key")
    entries = rows.groupBy("driverId").agg(F.sort_array(F.collect_list(F.struct(keys, F.struct(*fields).alias("row")))).alias("e"))
    return entries.select("driverId", F.col("e.row").alias(name))


def driver_pages(t: Tables, circuits: DataFrame, p: Params = DEFAULT_PARAMS) -> DataFrame:
    """Every driver with a final standing or a result: seasons, victories by circuit, and teams.

    All lists are made of summed rows (a season, a circuit, a team), so a page
    stays small however many results a driver has. Empty lists are not null.
    """
    seasons = _listed(
        driver_histories(t, p), "seasons", [F.col("year")], ["year", "points", "wins", "races", "result_points"]
    )
    victories = _listed(
        circuit_winners(t, circuits, p), "victories", [-F.col("wins"), F.col("circuitId")], ["circuitId", "circuit", "wins"]
    )
    stays = enriched_results(t, p).groupBy("driverId", "constructorId").agg(
        F.max("constructor").alias("constructor"), F.min("year").alias("first_year"), F.max("year").alias("last_year")
    )
    teams = _listed(
        stays, "teams", [F.col("first_year"), F.col("constructorId")], ["constructorId", "constructor", "first_year", "last_year"]
    )
    about = clean_drivers(t.drivers).select("driverId", "driver", iso3_of("nationality").alias("country"))
    pages = seasons.join(victories, "driverId", "left").join(teams, "driverId", "left").join(about, "driverId", "left")
    return pages.select(
        "driverId", "driver", "country", "seasons",
        F.coalesce("victories", F.array()).alias("victories"), F.coalesce("teams", F.array()).alias("teams"),
    )


def write_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Write each page as one line of JSON, and return all pages as written.

    A shelf is a folder for `SHELF_IDS` neighbouring ids, so shelves stay small
    however many drivers there are. Spark puts new shelves in place when all are
    written: a stopped run can be repeated and leaves one page per driver. Shelves
    without any driver in `pages` stay as they are.
    """
    text = F.to_json(F.struct(*pages.columns), {"ignoreNullFields": "false"}).alias("page")
    rows = pages.select(F.floor(F.col("driverId") / SHELF_IDS).alias("shelf"), text).repartition("shelf")
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("shelf").text(folder)
    return pages.sparkSession.read.schema(pages.schema).json(folder).select(*pages.columns)


def read_page(spark: SparkSession, folder: str, driver_id: int) -> str | None:
    """The JSON text of one driver's page, read from its shelf alone; None if it is not there."""
    shelf = spark.read.text(f"{folder}/shelf={int(driver_id) // SHELF_IDS}")
    row = shelf.where(F.get_json_object("value", "$.driverId") == str(int(driver_id))).first()
    return row.value if row else None
