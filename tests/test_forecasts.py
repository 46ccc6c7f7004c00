"""Podium forecasts beat a constant share and know nothing of the race itself."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import functions as F

from pitwall import jobs
from pitwall.config import Params
from pitwall.plans import forecasts
from pitwall.sources import read_tables
from tests.builders import race, result, tables


def test_forecasts_beat_the_constant_share(spark, sf001):
    rows = jobs.podium_forecast_error(spark, sf001).collect()
    assert len(rows) == 5
    error, constant = (sum(r[c] * r.results for r in rows) for c in ("error", "constant_error"))
    assert error < 0.95 * constant


def test_outcomes_of_a_race_and_later_ones_change_no_forecast(spark, sf001):
    t = read_tables(spark, sf001)
    before = {r.resultId: r for r in forecasts.podium_forecast(t).collect()}
    wanted = jobs.enriched_results(spark, sf001).join(jobs.recent_seasons(spark, sf001), "year").select("resultId").distinct()
    assert before.keys() == {r.resultId for r in wanted.collect()}
    assert all(0 <= r.chance <= 1 for r in before.values())
    changed = t.races.where("year = 2022").agg(F.min("date")).first()[0]
    late = t.races.where(F.col("date") >= changed).select("raceId", F.lit(True).alias("late"))
    swapped = t.results.join(late, "raceId", "left").withColumn(
        "position", F.when(F.col("late"), F.lit("1")).otherwise(F.col("position"))
    )
    swapped = swapped.select(*t.results.columns)
    other = replace(t, results=swapped.unionByName(swapped.limit(50)))  # repeated rows count once
    same = {r.raceId for r in t.races.where(F.col("date") <= changed).select("raceId").collect()}
    after = {r.resultId: r for r in forecasts.podium_forecast(other).collect()}
    assert after.keys() == before.keys()
    kept = [i for i, r in before.items() if r.raceId in same]
    assert kept
    assert all(abs(before[i].chance - after[i].chance) < 1e-5 for i in kept)


def test_without_earlier_seasons_there_is_no_chance(spark):
    t = tables(spark, races=[race(1, 2020, 1)], results=[result(1, 1, 1, 7, "3", "5"), result(2, 1, 2, 7, "\\N", "0")])
    rows = forecasts.podium_forecast(t, Params()).collect()
    assert sorted(tuple(r) for r in rows) == [(1, 1, 2020, 1, True, None), (2, 1, 2020, 2, False, None)]
    assert forecasts.podium_forecast(tables(spark)).count() == 0
