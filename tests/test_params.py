"""Parameters change the outputs the way their names say."""

from __future__ import annotations

import json

from pitwall.config import Params
from pitwall.plans import constructors, drivers, model, report
from pitwall.sources import read_tables


def test_one_season_range_keeps_only_that_season(spark, sf001):
    t = read_tables(spark, sf001)
    year = model.season_list(t).first().year
    p = Params(year_from=year, year_to=year)
    assert {r.year for r in model.selected_races(t, p).collect()} == {year}
    assert {r.year for r in drivers.final_driver_standings(t, p).collect()} <= {year}


def test_top_n_and_recent_seasons_shape_the_report(spark, sf001):
    t = read_tables(spark, sf001)
    p = Params(top_n=3, recent_seasons=2)
    doc = json.loads(report.report_document(t, p).first().document)
    assert len(doc["top_drivers"]) <= 3 and len(doc["top_constructors"]) == 3
    assert len(doc["anim_years"]) == 2 and sorted(doc["animation_data"]) == [str(y) for y in doc["anim_years"]]
    assert all(len(frame["standings"]) <= 3 for frames in doc["animation_data"].values() for frame in frames)
    ranks = constructors.constructor_rank_progression(t, p).collect()
    assert max(r.rank for r in ranks) <= 3


def test_min_age_moves_the_age_rule(spark, sf001):
    t = read_tables(spark, sf001)
    strict = model.enriched_results(t, Params(min_age=30)).count()
    loose = model.enriched_results(t, Params(min_age=0)).count()
    assert strict < model.enriched_results(t).count() <= loose
