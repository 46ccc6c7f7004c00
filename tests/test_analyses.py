"""Rules of the analyses, each on a few hand-built rows with a worked answer."""

from __future__ import annotations

import json

from pitwall.config import Params
from pitwall.plans import constructors, countries, drivers, report
from pitwall.plans.model import enriched_results
from tests.builders import constructor, constructor_standing, driver, driver_standing, race, result, tables


def test_age_rule_keeps_exactly_eighteen_and_unknown(spark):
    t = tables(
        spark,
        races=[race(1, 2015, 1)],
        drivers=[driver(1, dob="1997-12-31"), driver(2, dob="1998-01-01"), driver(3, dob="\\N")],
        constructors=[constructor(1)],
        results=[result(i, 1, i, 1, str(i), "1") for i in (1, 2, 3)],
    )
    assert sorted(r.driverId for r in enriched_results(t).collect()) == [1, 3]


def test_under_age_win_is_lost_to_the_constructor(spark):
    t = tables(
        spark,
        races=[race(1, 2015, 1), race(2, 2015, 2)],
        drivers=[driver(1, dob="2000-01-01"), driver(2)],
        constructors=[constructor(1), constructor(2)],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 2, 2, "1", "25")],
    )
    got = constructors.top_constructors(t).collect()
    assert [(r.constructor, r.wins) for r in got] == [("Team 2", 1)]


def test_final_means_highest_race_id_for_drivers_and_highest_round_for_constructors(spark):
    t = tables(
        spark,
        races=[race(9, 2010, 1), race(5, 2010, 2)],
        drivers=[driver(1)],
        constructors=[constructor(1)],
        driver_standings=[driver_standing(1, 9, 1, "10"), driver_standing(2, 5, 1, "18")],
        constructor_standings=[constructor_standing(1, 9, 1, "10", "1"), constructor_standing(2, 5, 1, "18", "1")],
    )
    assert [r.points for r in drivers.final_driver_standings(t).collect()] == [10.0]
    assert [r.points for r in constructors.final_constructor_standings(t).collect()] == [18.0]
    mismatch = drivers.final_round_mismatch(t).collect()
    assert [(r.by_id_race, r.by_round_race) for r in mismatch] == [(9, 5)]


def test_namesakes_keep_the_lower_ranked_series(spark):
    # Made-up drivers 1 and 2 share a full name; driver 1 scores more.
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2011, 1)],
        drivers=[driver(1, forename="Ana", surname="Lee"), driver(2, forename="Ana", surname="Lee"), driver(3)],
        driver_standings=[
            driver_standing(1, 1, 1, "30"), driver_standing(2, 2, 2, "20"), driver_standing(3, 2, 3, "10"),
        ],
    )
    flat = drivers.driver_points_per_season(t).collect()
    assert sorted((r.rank, r.driverId) for r in flat) == [(1, 1), (2, 2), (3, 3)]
    labels = [(r.position, r.driver) for r in drivers.top_drivers(t).collect()]
    assert labels == [(1, "Ana Lee"), (2, "Ann Driver3")]
    series = report.driver_points_season(t).first()[0]
    assert series == {"Ana Lee": {2011: 20.0}, "Ann Driver3": {2011: 10.0}}


def test_top_drivers_ties_go_to_the_smaller_id(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1)],
        drivers=[driver(i) for i in range(1, 13)],
        driver_standings=[driver_standing(i, 1, i, "5" if i >= 10 else str(20 - i)) for i in range(1, 13)],
    )
    p = Params(top_n=10)
    ids = [r.driverId for r in sorted(drivers.driver_points_per_season(t, p).collect(), key=lambda r: r.rank)]
    assert ids == [1, 2, 3, 4, 5, 6, 7, 8, 9, 10]


def test_repeated_final_standing_counts_once_in_totals_and_twice_in_frames(spark):
    row = driver_standing(1, 1, 1, "25")
    t = tables(spark, races=[race(1, 2020, 1)], drivers=[driver(1)], driver_standings=[row, row])
    assert [r.points for r in drivers.driver_points_per_season(t).collect()] == [25.0]
    frames = drivers.race_leaderboard_frames(t).collect()
    assert sorted(r.rank for r in frames) == [1, 2]


def test_win_by_unknown_constructor_is_not_counted(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2010, 2)],
        drivers=[driver(1)],
        constructors=[constructor(1)],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 1, 99, "1", "25")],
    )
    rows = constructors.constructor_wins_per_season(t).collect()
    assert [(r.constructor, r.wins) for r in rows] == [("Team 1", 1)]


def test_names_shared_by_two_ids_add_up(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2010, 2)],
        drivers=[driver(1)],
        constructors=[constructor(1, "Same"), constructor(2, "Same"), constructor(3, None)],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 1, 2, "1", "25"), result(3, 2, 1, 3, "1", "25")],
    )
    assert [(r.constructor, r.wins) for r in constructors.top_constructors(t).collect()] == [("Same", 2)]


def test_country_codes_merge_aliases_and_drop_unmapped(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1)],
        drivers=[
            driver(1, nationality="German"), driver(2, nationality="East German"),
            driver(3, nationality="Hong Kong"),
        ],
        results=[result(i, 1, i, 1, str(i + 3), "1") for i in (1, 2, 3)],
    )
    rows = countries.country_stats_per_season(t).collect()
    assert [(r.iso3, r.drivers, r.wins, r.podiums) for r in rows] == [("DEU", 2, 0, 0)]
    stats = report.choropleth_data(t).first()[0][2010]
    assert stats.points == {"DEU": 2.0} and stats.wins == {} and stats.podiums == {}
    assert stats.drivers == {"DEU": 2}


def test_one_driver_in_two_seasons_counts_once_overall(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2011, 1)],
        drivers=[driver(1)],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 1, 1, "2", "18")],
    )
    per_season = sorted((r.year, r.drivers) for r in countries.country_stats_per_season(t).collect())
    assert per_season == [(2010, 1), (2011, 1)]
    assert [r.drivers for r in countries.country_stats_total(t).collect()] == [1]
    rollup = {(r.level, r.year): r.drivers for r in countries.country_stats_rollup(t).collect()}
    assert rollup == {("season", 2010): 1, ("season", 2011): 1, ("total", None): 1}


def test_points_round_halves_to_even(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2011, 1)],
        drivers=[driver(1)],
        results=[result(1, 1, 1, 1, "5", "0.25"), result(2, 2, 1, 1, "5", "0.75")],
    )
    got = sorted((r.year, r.points) for r in countries.country_stats_per_season(t).collect())
    assert got == [(2010, 0.2), (2011, 0.8)]
    assert [r.points for r in countries.country_stats_total(t).collect()] == [1.0]


def test_best_driver_ties_go_to_the_first_name(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1)],
        drivers=[driver(1, forename="Zed"), driver(2, forename="Abe"), driver(3, forename="\\N")],
        results=[result(1, 1, 1, 1, "1", "10"), result(2, 1, 2, 1, "2", "10"), result(3, 1, 3, 1, "3", "50")],
    )
    rows = countries.top_driver_per_country(t).collect()
    assert [(r.iso3, r.driver, r.points) for r in rows] == [("GBR", "Abe Driver2", 10.0)]


def _season(rounds):
    return [race(100 + r, 2010, r) for r in rounds]


def test_asof_carries_the_whole_row_and_is_absent_before_the_first(spark):
    t = tables(
        spark,
        races=_season([1, 2, 3, 4]),
        constructors=[constructor(1)],
        constructor_standings=[constructor_standing(1, 102, 1, "5", "1"), constructor_standing(2, 104, 1, "9", "\\N")],
    )
    got = sorted((r.round, r.source_round, r.points, r.position) for r in constructors.constructor_standings_asof(t).collect())
    assert got == [(2, 2, 5.0, 1), (3, 2, 5.0, 1), (4, 4, 9.0, None)]


def test_null_position_ranks_last(spark):
    t = tables(
        spark,
        races=_season([1, 2]),
        constructors=[constructor(i) for i in (1, 2, 3)],
        constructor_standings=[
            constructor_standing(1, 101, 1, "10", "1"), constructor_standing(2, 101, 2, "5", "2"),
            constructor_standing(3, 101, 3, "1", "3"), constructor_standing(4, 102, 1, "30", "\\N"),
            constructor_standing(5, 102, 2, "6", "1"), constructor_standing(6, 102, 3, "2", "2"),
        ],
    )
    got = {(r.round, r.constructorId): r.rank for r in constructors.constructor_rank_progression(t).collect()}
    assert got[(1, 1)] == 1 and got[(2, 1)] == 3 and got[(2, 2)] == 1


def test_choice_by_points_when_no_positions_and_fill_up_with_nulls(spark):
    no_pos = [constructor_standing(i, 101, i, str(i), "\\N") for i in range(1, 13)]
    t = tables(spark, races=_season([1]), constructors=[constructor(i) for i in range(1, 13)], constructor_standings=no_pos)
    chosen = sorted(r.constructorId for r in constructors.season_top_constructors(t).collect())
    assert chosen == list(range(3, 13))
    some_pos = [constructor_standing(i, 101, i, str(i), str(i) if i <= 8 else "\\N") for i in range(1, 13)]
    t = tables(spark, races=_season([1]), constructors=[constructor(i) for i in range(1, 13)], constructor_standings=some_pos)
    chosen = sorted(r.constructorId for r in constructors.season_top_constructors(t).collect())
    assert chosen == list(range(1, 11))


def test_rank_is_among_the_chosen_and_nameless_leave_gaps(spark):
    rows = [constructor_standing(i, 101, i, str(100 - i), str(i)) for i in range(1, 12)]
    # The round-1 leader (constructor 1) ends the season eleventh.
    rows += [constructor_standing(20 + i, 102, i, str(100 - i), str(11 if i == 1 else i - 1)) for i in range(1, 12)]
    names = [constructor(i, None if i == 3 else "") for i in range(1, 12)]
    t = tables(spark, races=_season([1, 2]), constructors=names, constructor_standings=rows)
    got = sorted((r.round, r.rank, r.constructorId) for r in constructors.constructor_rank_progression(t).collect())
    round1 = [(rank, cid) for rnd, rank, cid in got if rnd == 1]
    assert round1[0] == (1, 2)
    assert [rank for rank, _ in round1] == [1, 3, 4, 5, 6, 7, 8, 9, 10]
    assert 1 not in {cid for _, _, cid in got}


def test_race_without_standings_gives_an_empty_frame(spark):
    t = tables(
        spark,
        races=[race(1, 2020, 1, "Grand Prix Ñ"), race(2, 2020, 2)],
        drivers=[driver(1)],
        driver_standings=[driver_standing(1, 1, 1, "25")],
    )
    flat = sorted(drivers.race_leaderboard_frames(t).collect(), key=lambda r: r.raceId)
    assert flat[1].rank is None and flat[1].driverId is None
    frames = report.animation_data(t).first()[0][2020]
    assert [f.race for f in frames] == ["Grand Prix Ñ", "Race 2"]
    assert frames[1].standings == []


def test_document_has_twelve_keys_and_unescaped_text(spark):
    t = tables(
        spark,
        races=[race(1, 2020, 1, "Grand Prix Ñ")],
        drivers=[driver(1, forename="Zoë")],
        constructors=[constructor(1, "Équipe")],
        results=[result(1, 1, 1, 1, "1", "25")],
        driver_standings=[driver_standing(1, 1, 1, "25", "1")],
        constructor_standings=[constructor_standing(1, 1, 1, "25", "1")],
    )
    text = report.report_document(t).first()[0]
    assert "Zoë" in text and "Équipe" in text and "\\u" not in text
    doc = json.loads(text)
    assert list(doc) == [
        "years", "top_drivers", "driver_points_season", "top_constructors", "constructor_wins",
        "choropleth_data", "choropleth_total", "choropleth_top_driver", "bump_data", "bump_years",
        "animation_data", "anim_years",
    ]
    assert doc["animation_data"]["2020"][0]["standings"] == [{"driver": "Zoë Driver1", "points": 25.0, "wins": 1}]
    assert doc["choropleth_data"]["2020"]["wins"] == {"GBR": 1}


def test_season_without_results_has_empty_country_maps(spark):
    t = tables(spark, races=[race(1, 2020, 1), race(2, 2021, 1)], drivers=[driver(1)],
               results=[result(1, 1, 1, 1, "1", "25")])
    data = report.choropleth_data(t).first()[0]
    assert data[2021].points == {} and data[2021].drivers == {}
    bump = report.bump_data(t).first()[0]
    assert bump == {2020: [], 2021: []}


def test_unknown_driver_is_written_as_null_in_the_document(spark):
    t = tables(
        spark,
        races=[race(1, 2020, 1)],
        drivers=[driver(1)],
        driver_standings=[driver_standing(1, 1, 1, "18"), driver_standing(2, 1, 77, "25", "1")],
    )
    doc = json.loads(report.report_document(t).first().document)
    standings = doc["animation_data"]["2020"][0]["standings"]
    assert standings[0] == {"driver": None, "points": 25.0, "wins": 1}
    assert doc["top_drivers"] == ["77", "Ann Driver1"]
    assert doc["driver_points_season"]["77"] == {"2020": 25.0}


def test_history_of_a_chosen_and_of_an_unknown_driver(spark):
    t = tables(
        spark,
        races=[race(1, 2010, 1), race(2, 2011, 1)],
        drivers=[driver(1), driver(2)],
        results=[result(1, 1, 1, 1, "1", "25"), result(2, 2, 2, 1, "1", "25")],
        driver_standings=[driver_standing(1, 1, 1, "25", "1"), driver_standing(2, 2, 1, "0"), driver_standing(3, 2, 2, "25", "1")],
    )
    got = sorted((r.year, r.points, r.races, r.result_points) for r in drivers.driver_history(t, driver_id=1).collect())
    assert got == [(2010, 25.0, 1, 25.0), (2011, 0.0, None, None)]
    assert drivers.driver_history(t, driver_id=999).count() == 0
    assert {r.driverId for r in drivers.driver_history(t).collect()} == {1}
