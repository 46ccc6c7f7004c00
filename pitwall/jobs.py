"""Runnable jobs: each takes (spark, path) and returns a DataFrame.

`path` is a folder holding the six inputs as `{table}.parquet` (files or
folders of part files). Analyses read the whole tables lazily and return the
plan of their result, so nothing runs until the caller acts on it. The
exceptions do their work when called and return what they wrote: the store,
archive, driver-page, report-file and stream jobs; `driver_career_totals`, which
checkpoints its range-partitioned rows to number them; `driver_car_ratings` and
`teammate_links`, which work step by step; and the podium forecasts, which fit
their model first.
"""

from __future__ import annotations

import functools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pitwall import streaming
from pitwall.config import DEFAULT_PARAMS, Params
from pitwall.plans import (
    archive,
    audits,
    championships,
    charts,
    clean,
    constructors,
    countries,
    drivers,
    duels,
    forecasts,
    model,
    pages,
    ratings,
    report,
    stores,
)
from pitwall.session import fresh_folder
from pitwall.sinks import FileSystem, read_json_document, read_merged, write_json_document
from pitwall.sources import Tables, ensure_required_columns, read_tables
from pitwall.sources import required_columns_check as _required_columns_check
from pitwall.sources.tables import read_lookup

Plan = Callable[[Tables, Params], DataFrame]
Job = Callable[..., DataFrame]


def _job(plan: Plan) -> Job:
    @functools.wraps(plan)
    def run(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
        return plan(read_tables(spark, path), params)

    return run


def _table_job(fn: Callable[[DataFrame], DataFrame], table: str) -> Job:
    @functools.wraps(fn)
    def run(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
        return fn(read_tables(spark, path).get(table))

    return run


def required_columns_check(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """One row per required (table, column) telling whether the input has it."""
    return _required_columns_check(spark, path)


# Cleaning
clean_results = _table_job(clean.clean_results, "results")
clean_drivers = _table_job(clean.clean_drivers, "drivers")
clean_driver_standings = _table_job(clean.clean_driver_standings, "driver_standings")
clean_constructor_standings = _table_job(clean.clean_constructor_standings, "constructor_standings")
dedup_results = _table_job(clean.dedup_results, "results")

# Seasons and enriched facts
selected_races = _job(model.selected_races)
season_list = _job(model.season_list)
recent_seasons = _job(model.recent_seasons)
season_calendar = _job(model.season_calendar)
enriched_results = _job(model.enriched_results)
enriched_driver_standings = _job(model.enriched_driver_standings)
enriched_constructor_standings = _job(model.enriched_constructor_standings)

# Drivers
final_driver_standings = _job(drivers.final_driver_standings)
driver_points_per_season = _job(drivers.driver_points_per_season)
top_drivers = _job(drivers.top_drivers)
driver_career_totals = _job(drivers.driver_career_totals)
season_champions = _job(drivers.season_champions)
race_top10_drivers = _job(drivers.race_top10_drivers)
race_leaderboard_frames = _job(drivers.race_leaderboard_frames)
final_round_mismatch = _job(drivers.final_round_mismatch)
driver_season_summary = _job(drivers.driver_season_summary)
points_reconciliation = _job(drivers.points_reconciliation)


def driver_history(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, driver_id: int | None = None
) -> DataFrame:
    """One driver's season-end standing and result totals in every season.

    Without `driver_id`, the driver with most season-end standings (ties to
    the smaller id) is taken.
    """
    return drivers.driver_history(read_tables(spark, path), params, driver_id)


driver_rank_progression = _job(drivers.driver_rank_progression)
teammate_duels = _job(duels.teammate_duels)
teammate_links = _job(duels.teammate_links)
driver_car_ratings = _job(ratings.driver_car_ratings)
podium_forecast = _job(forecasts.podium_forecast)
podium_forecast_error = _job(forecasts.podium_forecast_error)
standings_from_results = _job(championships.standings_from_results)
rescored_champions = _job(championships.rescored_champions)
unexplained_points = _job(championships.unexplained_points)

# Constructors
constructor_wins_per_season = _job(constructors.constructor_wins_per_season)
constructor_wins_by_season = _job(constructors.constructor_wins_by_season)
top_constructors = _job(constructors.top_constructors)
constructor_points_per_season = _job(constructors.constructor_points_per_season)
final_constructor_standings = _job(constructors.final_constructor_standings)
season_top_constructors = _job(constructors.season_top_constructors)
constructor_standings_asof = _job(constructors.constructor_standings_asof)
constructor_rank_progression = _job(constructors.constructor_rank_progression)

# Countries
driver_country_codes = _job(countries.driver_country_codes)
country_stats_per_season = _job(countries.country_stats_per_season)
country_stats_total = _job(countries.country_stats_total)
country_stats_rollup = _job(countries.country_stats_rollup)
top_driver_per_country = _job(countries.top_driver_per_country)
approx_drivers_per_season = _job(countries.approx_drivers_per_season)
approx_drivers_per_country = _job(countries.approx_drivers_per_country)
unmapped_nationalities = _job(countries.unmapped_nationalities)

# Data quality
age_filter_audit = _job(audits.age_filter_audit)
underage_results = _job(audits.underage_results)
coercion_audit = _job(audits.coercion_audit)
repeated_rows_report = _job(audits.repeated_rows_report)
orphan_references = _job(audits.orphan_references)
races_without_standings = _job(audits.races_without_standings)
namesake_drivers = _job(audits.namesake_drivers)
race_winners = _job(audits.race_winners)

# Report views
driver_points_season = _job(report.driver_points_season)
constructor_wins = _job(report.constructor_wins)
choropleth_data = _job(report.choropleth_data)
choropleth_total = _job(report.choropleth_total)
choropleth_top_driver = _job(report.choropleth_top_driver)
bump_data = _job(report.bump_data)
animation_data = _job(report.animation_data)
report_document = _job(report.report_document)


# Charts
title_fight_gap = _job(charts.title_fight_gap)


def retirement_causes(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Results of each season by how they ended; also reads `status`."""
    return charts.retirement_causes(read_tables(spark, path), read_lookup(spark, path, "status"), params)


def circuit_winners(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """Each driver's wins at each circuit; also reads `circuits`."""
    return charts.circuit_winners(read_tables(spark, path), read_lookup(spark, path, "circuits"), params)


def driver_pages(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, folder: str | None = None
) -> DataFrame:
    """Write one JSON page per driver below `folder` (by default a new one below
    the checkpoint root) and return the written pages; also reads `circuits`."""
    made = pages.driver_pages(read_tables(spark, path), read_lookup(spark, path, "circuits"), params)
    return pages.write_pages(made, folder or fresh_folder(spark, "driver_pages"))


def circuit_lap_records(spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS) -> DataFrame:
    """The fastest race lap at each circuit; also reads `circuits`."""
    return charts.circuit_lap_records(read_tables(spark, path), read_lookup(spark, path, "circuits"), params)


def archive_load(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, folder: str | None = None, load: int = 0
) -> DataFrame:
    """Load usable fact rows as typed tables and set faulty rows aside; returns
    the faults: fact_table, row_id, reason, value.

    A load that stopped is finished by running it again with the same `folder`
    and `load`. Without `folder`, a new one below the checkpoint root is used.
    """
    faults = archive.load_archive(read_tables(spark, path), folder or fresh_folder(spark, "archive"), load)
    return faults.select("fact_table", "row_id", "reason", "value")


def enriched_results_store(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, table_path: str | None = None
) -> DataFrame:
    """Write the enriched results as a season-split table and read it back.

    Without `table_path`, a new folder below the checkpoint root is used.
    """
    target = table_path or fresh_folder(spark, "enriched_results")
    return stores.store_enriched_results(read_tables(spark, path), target, params)


def report_json_sink(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, file_path: str | None = None
) -> DataFrame:
    """Write the report document as one JSON file; return its size and key count.

    Without `file_path`, the file goes to a new folder below the checkpoint root.
    """
    target = file_path or f"{fresh_folder(spark, 'report')}/report.json"
    return stores.write_report(read_tables(spark, path), target, params)


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def constructor_wins_stream(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, work: str | None = None
) -> DataFrame:
    """Stream the results of `path` to the end and return the running wins
    per season and constructor name.

    `work` holds the output table and the stream's checkpoint; rerunning
    with the same `work` resumes where the last run stopped.
    """
    work = work or fresh_folder(spark, "constructor_wins_stream")
    query = streaming.constructor_wins_stream(
        read_tables(spark, path), path, f"{work}/table", f"{work}/checkpoint", params
    )
    query.awaitTermination()
    table = read_merged(spark, f"{work}/table")
    if table is None:
        return _empty(spark, "year int, constructor string, wins bigint")
    return table.select("year", "constructor", "wins")


def country_stats_stream(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, work: str | None = None
) -> DataFrame:
    """Stream the results of `path` to the end and return the per-season
    country statistics kept by the stream."""
    work = work or fresh_folder(spark, "country_stats_stream")
    query = streaming.country_stats_stream(
        read_tables(spark, path), path, f"{work}/table", f"{work}/checkpoint", params
    )
    query.awaitTermination()
    table = streaming.jobs.current_country_stats(spark, f"{work}/table")
    if table is None:
        return _empty(
            spark, "year int, iso3 string, points double, wins bigint, drivers bigint, podiums bigint"
        )
    return table


def live_leaderboard_stream(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, work: str | None = None
) -> DataFrame:
    """Stream the driver standings of `path` to the end and return the top
    drivers after each race as kept by the stream."""
    work = work or fresh_folder(spark, "live_leaderboard_stream")
    query = streaming.live_leaderboard_stream(
        read_tables(spark, path), path, f"{work}/table", f"{work}/checkpoint", params
    )
    query.awaitTermination()
    table = streaming.jobs.current_leaderboard(spark, f"{work}/table")
    if table is None:
        return _empty(
            spark, "raceId bigint, rank int, driverId bigint, driver string, points double, wins bigint"
        )
    return table


def report_refresh_stream(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, work: str | None = None
) -> DataFrame:
    """Stream the three fact tables of `path` to the end, refreshing the
    report file as they land, and return the final document."""
    work = work or fresh_folder(spark, "report_refresh_stream")
    document_path = f"{work}/report.json"
    t = read_tables(spark, path)
    queries = streaming.report_refresh_stream(
        t, path, f"{work}/landing", document_path, f"{work}/checkpoint", params
    )
    for query in queries:
        query.awaitTermination()
    # Every landed epoch is followed by a refresh that starts after it, so the
    # file is already current; only an input with no rows at all leaves none.
    if not FileSystem(spark, document_path).exists(document_path):
        landed = streaming.jobs.landed_tables(spark, t, f"{work}/landing")
        write_json_document(report.report_document(landed, params), document_path)
    return read_json_document(spark, document_path).select("document")


def championship_report(
    spark: SparkSession, path: str, params: Params = DEFAULT_PARAMS, file_path: str | None = None
) -> DataFrame:
    """The whole batch job: check the inputs, build the report, write it as
    one JSON file and return the written document (one row, `document`).

    Stops before any analysis when an input lacks a required column. Without
    `file_path`, the file goes to a new folder below the checkpoint root;
    rerunning with the same `file_path` replaces the file with the same bytes.
    """
    ensure_required_columns(spark, path)
    target = file_path or f"{fresh_folder(spark, 'report')}/report.json"
    write_json_document(report.report_document(read_tables(spark, path), params), target)
    return read_json_document(spark, target).select("document")
