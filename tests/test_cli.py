"""The command line lists jobs, runs one to parquet and writes the report."""

from __future__ import annotations

import json
import os
import tempfile

from pitwall.__main__ import job_names, main


def test_list_names_every_job(capsys):
    assert main(["list"]) == 0
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert {"championship_report", "season_champions", "constructor_rank_progression"} <= set(printed)


def test_run_and_report(spark, sf0001):
    out = tempfile.mkdtemp(prefix="pitwall-cli-")
    assert main(["run", "season_list", "--input", sf0001, "--output", os.path.join(out, "seasons")]) == 0
    years = [r.year for r in spark.read.parquet(os.path.join(out, "seasons")).collect()]
    assert years and len(set(years)) == len(years)
    report = os.path.join(out, "report.json")
    assert main(["report", "--input", sf0001, "--output", report]) == 0
    with open(report, encoding="utf-8") as f:
        assert len(json.load(f)) == 12
