"""Physical plans stay inside the JVM, prune columns, push filters down and
never pair rows blindly."""

from __future__ import annotations

import pytest

from pitwall import jobs

BATCH_JOBS = [
    "enriched_results", "driver_points_per_season", "constructor_wins_per_season",
    "country_stats_per_season", "country_stats_rollup", "top_driver_per_country",
    "constructor_rank_progression", "constructor_standings_asof", "race_leaderboard_frames",
    "race_top10_drivers", "season_top_constructors", "final_round_mismatch",
    "repeated_rows_report", "orphan_references", "report_document",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_and_no_blind_pairing(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    for operator in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert operator not in plan, operator


def test_season_filter_reaches_the_races_scan(spark, sf0001):
    plan = _plan(jobs.enriched_results(spark, sf0001))
    assert "GreaterThanOrEqual(year,2000)" in plan and "LessThanOrEqual(year,2024)" in plan


def test_results_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.constructor_wins_per_season(spark, sf0001))
    scans = [line for line in plan.splitlines() if "results.parquet" in line]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema: ")[1]
        assert "fastestLapTime" not in schema and "milliseconds" not in schema


def test_top_k_per_race_limits_before_the_shuffle(spark, sf0001):
    plan = _plan(jobs.race_top10_drivers(spark, sf0001))
    assert "WindowGroupLimit" in plan


def test_country_levels_share_one_pass(spark, sf0001):
    plan = _plan(jobs.country_stats_rollup(spark, sf0001))
    assert "Expand" in plan


def _nodes(node):
    yield node
    children = node.children()
    for i in range(children.size()):
        yield from _nodes(children.apply(i))


def _bounded(node) -> bool:
    """Whether a window's input is bounded: a limit, or one row per task."""
    for below in _nodes(node):
        name = below.nodeName()
        if name in ("TakeOrderedAndProject", "GlobalLimit", "CollectLimit"):
            return True
        if name.endswith("Aggregate") and "_part" in below.toString() and "_size" in below.toString():
            return True
    return False


@pytest.mark.parametrize("name", BATCH_JOBS + ["driver_career_totals", "top_drivers", "top_constructors"])
def test_windows_without_partitions_only_see_bounded_rows(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().sparkPlan()
    for node in _nodes(plan):
        if node.nodeName() == "Window" and node.partitionSpec().isEmpty():
            assert _bounded(node), node.toString()[:500]


def _final_scans(df, table: str) -> int:
    """How often the plan that ran reads a table."""
    df.collect()
    plan = _plan(df).split("== Initial Plan ==")[0]
    return sum("FileScan" in line and f"{table}.parquet" in line for line in plan.splitlines())


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("driver_points_per_season", "driver_standings"),
        ("constructor_rank_progression", "constructor_standings"),
        ("coercion_audit", "results"),
        ("coercion_audit", "/driver_standings"),
        ("report_document", "/results"),
    ],
)
def test_facts_are_read_once(spark, sf0001, name, table):
    assert _final_scans(getattr(jobs, name)(spark, sf0001), table) == 1


def test_driver_id_reaches_the_scans(spark, sf0001):
    plan = _plan(jobs.driver_history(spark, sf0001, driver_id=1))
    for table in ("results", "driver_standings"):
        scans = [line for line in plan.splitlines() if "FileScan" in line and f"{table}.parquet" in line]
        assert scans and all("EqualTo(driverId,1)" in scan for scan in scans)
