"""Streaming jobs over the fact tables, with the dimensions held fixed.

Each job joins the stream to the fixed tables with the same plans as the
batch jobs, and writes every micro-batch through `foreachBatch` into a table
whose batches are committed once per epoch id. With the query's checkpoint
folder, a restart after a stop replays exactly the uncommitted epochs, so no
row is lost or counted twice. Queries run with an available-now trigger: they
take everything that has arrived, in file order, then stop.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.functions import round_half_even
from pitwall.operators import top_k_per_group
from pitwall.plans.constructors import constructor_wins_by_season
from pitwall.plans.countries import results_with_country
from pitwall.plans.model import enriched_driver_standings
from pitwall.plans.report import report_document
from pitwall.sinks import append_batch, merge_batch, read_appended, read_merged, write_json_document
from pitwall.sources import Tables, table_schema
from pitwall.streaming.sources import read_stream


def _start(df: DataFrame, mode: str, checkpoint: str, sink) -> StreamingQuery:
    return (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(sink)
        .trigger(availableNow=True)
        .start()
    )


def constructor_wins_stream(
    t: Tables, folder: str, table_path: str, checkpoint: str, p: Params = DEFAULT_PARAMS
) -> StreamingQuery:
    """Running wins per season and constructor name as results arrive.

    The streaming aggregate keeps one count per (year, name); each epoch's
    updated counts replace their rows in the table at `table_path`.
    """
    spark = t.races.sparkSession
    streamed = t.with_table("results", read_stream(spark, folder, "results"))
    wins = constructor_wins_by_season(streamed, p)

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        merge_batch(
            table_path, batch, ["year", "constructor"], [("wins", "desc")], epoch, F.col("year")
        )
        batch.unpersist()

    return _start(wins, "update", checkpoint, sink)


_COUNTRY_COLUMNS = ["year", "iso3", "points", "wins", "drivers", "podiums"]


def country_stats_stream(
    t: Tables, folder: str, table_path: str, checkpoint: str, p: Params = DEFAULT_PARAMS
) -> StreamingQuery:
    """Per-season country statistics kept current as results arrive.

    Distinct drivers cannot be counted by a streaming aggregate, so state is
    kept one level down, per (year, country, driver), in `{table_path}/drivers`;
    each epoch then recounts only the countries it touched into
    `{table_path}/countries`. Both merges are keyed by the epoch id.
    """
    spark = t.races.sparkSession
    streamed = t.with_table("results", read_stream(spark, folder, "results"))
    pos = F.col("position")
    per_driver = results_with_country(streamed, p).groupBy("year", "iso3", "driverId").agg(
        F.sum("points").alias("points"),
        F.count_if(pos == 1).alias("wins"),
        F.count_if(pos.between(1, p.podium_max)).alias("podiums"),
    )
    drivers_path = f"{table_path}/drivers"
    countries_path = f"{table_path}/countries"

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        merge_batch(
            drivers_path, batch, ["year", "iso3", "driverId"], [("points", "desc")], epoch, F.col("year")
        )
        touched = batch.select("year", "iso3").distinct()
        # The epoch's seasons (a handful of values) select the table's season
        # partitions to read, so the recount never opens other seasons.
        years = [r.year for r in batch.select("year").distinct().collect()]
        stored = read_merged(spark, drivers_path, years)
        if stored is not None:
            per_country = (
                stored.join(touched, ["year", "iso3"], "left_semi")
                .groupBy("year", "iso3")
                .agg(
                    round_half_even(F.sum("points"), 1).alias("points"),
                    F.sum("wins").alias("wins"),
                    F.count(F.lit(1)).alias("drivers"),
                    F.sum("podiums").alias("podiums"),
                )
            )
            merge_batch(
                countries_path, per_country, ["year", "iso3"], [("points", "desc")], epoch, F.col("year")
            )
        batch.unpersist()

    return _start(per_driver, "update", checkpoint, sink)


_BOARD_COLUMNS = ["raceId", "rank", "driverId", "driver", "points", "wins", "driverStandingsId", "year"]


def _board_order():
    return [F.desc("points"), F.asc("driverId"), F.desc("wins"), F.asc("driverStandingsId")]


def live_leaderboard_stream(
    t: Tables, folder: str, table_path: str, checkpoint: str, p: Params = DEFAULT_PARAMS
) -> StreamingQuery:
    """The top drivers after each race, revised as standing rows arrive.

    Rows are only ever added, so a race's new top list is the top of its
    stored list plus the epoch's new rows: the stored table is the state,
    holding at most top_n rows per race, split by season, and late rows for
    earlier races revise just those races' seasons.
    """
    spark = t.races.sparkSession
    streamed = t.with_table("driver_standings", read_stream(spark, folder, "driver_standings"))
    rows = enriched_driver_standings(streamed, p).select(
        "year", "raceId", "driverStandingsId", "driverId", "driver", "points", "wins"
    )

    def sink(batch: DataFrame, epoch: int) -> None:
        batch = batch.persist()
        # The epoch's seasons (a handful of values) choose the stored board's
        # season partitions to open.
        years = [r.year for r in batch.select("year").distinct().collect()]
        current = read_merged(spark, table_path, years)
        pool = batch
        if current is not None:
            touched = batch.select("raceId").distinct()
            earlier = current.join(touched, "raceId", "left_semi")
            pool = pool.unionByName(earlier.select(*batch.columns))
        board = top_k_per_group(pool, ["raceId"], _board_order(), p.top_n).select(
            "raceId", F.col("rank").cast("int").alias("rank"), *_BOARD_COLUMNS[2:]
        )
        merge_batch(table_path, board, ["raceId", "rank"], [("points", "desc")], epoch, F.col("year"))
        batch.unpersist()

    return _start(rows, "append", checkpoint, sink)


_FACTS = ("results", "driver_standings", "constructor_standings")


def report_refresh_stream(
    t: Tables,
    folder: str,
    landing_path: str,
    document_path: str,
    checkpoint: str,
    p: Params = DEFAULT_PARAMS,
) -> list[StreamingQuery]:
    """Rebuild the report document whenever fact rows arrive.

    Each fact stream lands its epochs in `{landing_path}/{table}`; after a new
    epoch lands, the report is rebuilt from everything landed so far and the
    file at `document_path` is replaced. Refreshes are serialised, and the
    file is replaced atomically, so readers always see a whole document.
    """
    spark = t.races.sparkSession
    lock = threading.Lock()

    def refresh() -> None:
        with lock:
            write_json_document(report_document(landed_tables(spark, t, landing_path), p), document_path)

    def landing_sink(table: str):
        def sink(batch: DataFrame, epoch: int) -> None:
            append_batch(f"{landing_path}/{table}", batch, epoch)
            # Also for an epoch landed before a stop: its refresh may be missing.
            refresh()

        return sink

    return [
        _start(
            read_stream(spark, folder, table), "append", f"{checkpoint}/{table}", landing_sink(table)
        )
        for table in _FACTS
    ]


def landed_tables(spark: SparkSession, t: Tables, landing_path: str) -> Tables:
    """The fixed dimensions of `t` with the fact rows landed so far."""
    out = t
    for table in _FACTS:
        landed = read_appended(spark, f"{landing_path}/{table}", table_schema(table))
        out = out.with_table(table, landed)
    return out


def current_country_stats(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The country table kept by `country_stats_stream`, or None before any epoch."""
    df = read_merged(spark, f"{table_path}/countries")
    return None if df is None else df.select(*_COUNTRY_COLUMNS)


def current_leaderboard(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The leaderboard kept by `live_leaderboard_stream`, or None before any epoch."""
    df = read_merged(spark, table_path)
    return None if df is None else df.select(*_BOARD_COLUMNS[:6])
