"""Laws the outputs obey on the bundled tables, and independence from input
partitioning."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from pitwall.plans import audits, constructors, countries, drivers, report
from pitwall.sources import Tables, read_tables
from tests.compare import canonical_rows


@pytest.fixture(scope="module")
def mid(spark, sf001) -> Tables:
    return read_tables(spark, sf001)


def test_approximate_driver_counts_are_close(mid):
    exact = {(r.year, r.iso3): r.drivers for r in countries.country_stats_per_season(mid).collect()}
    approx = {(r.year, r.iso3): r.drivers_estimate for r in countries.approx_drivers_per_country(mid).collect()}
    assert set(exact) == set(approx)
    close = sum(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    assert close >= 0.95 * len(exact)
    assert min(approx.values()) >= 1
    per_year = {r.year: r.drivers_estimate for r in countries.approx_drivers_per_season(mid).collect()}
    summary = drivers.driver_season_summary(mid).groupBy("year").count().collect()
    exact_year = {r.year: r["count"] for r in summary}
    assert set(per_year) == set(exact_year)
    assert sum(abs(per_year[y] - exact_year[y]) <= 0.05 * exact_year[y] for y in exact_year) >= 0.95 * len(exact_year)


def test_country_laws(mid):
    seasons = countries.country_stats_per_season(mid).collect()
    totals = {r.iso3: r for r in countries.country_stats_total(mid).collect()}
    assert all(r.wins <= r.podiums and r.drivers >= 1 for r in seasons)
    by_code = defaultdict(list)
    for r in seasons:
        by_code[r.iso3].append(r)
    for code, rows in by_code.items():
        assert totals[code].wins == sum(r.wins for r in rows)
        assert totals[code].podiums == sum(r.podiums for r in rows)
        assert max(r.drivers for r in rows) <= totals[code].drivers <= sum(r.drivers for r in rows)


def test_wins_add_up_per_constructor(mid):
    per_season = constructors.constructor_wins_per_season(mid).collect()
    top = {r.constructor: r.wins for r in constructors.top_constructors(mid).collect()}
    sums = Counter()
    for r in per_season:
        sums[r.constructor] += r.wins
    assert dict(sums) == top


def test_ranks_are_unique_within_a_round(mid):
    rows = constructors.constructor_rank_progression(mid).collect()
    keys = Counter((r.year, r.round, r.rank) for r in rows)
    assert max(keys.values()) == 1


def test_age_audit_laws(mid):
    audit = audits.age_filter_audit(mid).first()
    assert audit.after <= audit.before
    assert audits.underage_results(mid).count() == audit.before - audit.after


def test_coercion_counts_add_up(spark, mid):
    sizes = {name: mid.get(name).count() for name in ("results", "driver_standings", "constructor_standings", "drivers")}
    for r in audits.coercion_audit(mid).collect():
        assert r.missing + r.invalid + r.valid == sizes[r.table_name]


def test_career_top_ten_is_the_points_top_ten(mid):
    top = {r.driverId for r in drivers.driver_points_per_season(mid).collect()}
    first = {r.driverId for r in drivers.driver_career_totals(mid).where(F.col("rank") <= 10).collect()}
    assert top == first


def _shuffled(t: Tables) -> Tables:
    return Tables(
        races=t.races.repartition(5), results=t.results.repartition(7),
        drivers=t.drivers.repartition(3), constructors=t.constructors.repartition(2),
        driver_standings=t.driver_standings.repartition(6),
        constructor_standings=t.constructor_standings.repartition(4),
    )


@pytest.mark.parametrize(
    "plan",
    [
        drivers.driver_points_per_season, drivers.race_top10_drivers, drivers.final_round_mismatch,
        constructors.constructor_rank_progression, constructors.season_top_constructors,
        countries.top_driver_per_country, countries.country_stats_rollup,
    ],
)
def test_results_do_not_depend_on_partitioning(mid, plan):
    assert canonical_rows(plan(mid).collect()) == canonical_rows(plan(_shuffled(mid)).collect())


def test_report_is_the_same_on_every_run_and_partitioning(mid):
    first = report.report_document(mid).first().document
    assert report.report_document(_shuffled(mid)).first().document == first
