"""Driver pages hold what the single analyses return, and are written once per driver."""

from __future__ import annotations

import json

from pitwall import jobs
from pitwall.plans import pages


def test_pages_hold_every_season_victory_and_team(spark, odd, tmp_path):
    folder = str(tmp_path / "pages")
    jobs.driver_pages(spark, odd, folder=folder)
    rows = jobs.driver_pages(spark, odd, folder=folder).collect()  # writing again replaces the pages
    found = {r.driverId: r for r in rows}
    assert len(found) == len(rows)

    wins = jobs.circuit_winners(spark, odd).collect()
    expected = {one: [] for one in found}
    for w in sorted(wins, key=lambda w: (-w.wins, w.circuitId)):
        expected[w.driverId].append((w.circuitId, w.circuit, w.wins))
    assert {one: [tuple(v) for v in r.victories] for one, r in found.items()} == expected

    stays = {}
    for r in jobs.enriched_results(spark, odd).collect():
        first, last, _ = stays.setdefault(r.driverId, {}).get(r.constructorId, (r.year, r.year, None))
        stays[r.driverId][r.constructorId] = (min(first, r.year), max(last, r.year), r.constructor)
    for one, r in found.items():
        teams = [(first, team, name, last) for team, (first, last, name) in stays.get(one, {}).items()]
        teams.sort(key=lambda team: team[:2])
        assert [(x.first_year, x.constructorId, x.constructor, x.last_year) for x in r.teams] == teams

    busiest = max(found.values(), key=lambda r: len(r.seasons))
    history = jobs.driver_history(spark, odd, driver_id=busiest.driverId).orderBy("year").drop("driverId")
    assert [tuple(s) for s in busiest.seasons] == [tuple(r) for r in history.collect()]
    page = json.loads(pages.read_page(spark, folder, busiest.driverId))
    assert page == busiest.asDict(recursive=True)
