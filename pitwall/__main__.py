"""Command line: `python -m pitwall {list,report,run}`."""

from __future__ import annotations

import argparse
import inspect
import sys

from pitwall import jobs
from pitwall.config import Params
from pitwall.plans.report import report_document
from pitwall.session import build_session
from pitwall.sinks import write_json_document
from pitwall.sources import ensure_required_columns, read_tables

_NOT_JOBS = {"required_columns_check"}


def job_names() -> list[str]:
    names = []
    for name, fn in vars(jobs).items():
        module = getattr(fn, "__module__", "") or ""
        if name.startswith("_") or not callable(fn):
            continue
        if module != jobs.__name__ and not module.startswith("pitwall.plans"):
            continue
        params = list(inspect.signature(fn, follow_wrapped=False).parameters)
        if params[:2] == ["spark", "path"]:
            names.append(name)
    return sorted(names)


def _params(args) -> Params:
    return Params(
        year_from=args.year_from, year_to=args.year_to, min_age=args.min_age,
        top_n=args.top_n, podium_max=args.podium_max, recent_seasons=args.recent_seasons,
    )


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="pitwall", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("report", "run"):
        cmd = sub.add_parser(name)
        if name == "run":
            cmd.add_argument("job")
        cmd.add_argument("--input", required=True, help="folder with the six input tables")
        cmd.add_argument("--output", required=True, help="output file (report) or folder (run)")
        cmd.add_argument("--format", default="parquet", choices=["parquet", "csv"])
        defaults = Params()
        for field in ("year_from", "year_to", "min_age", "top_n", "podium_max", "recent_seasons"):
            cmd.add_argument("--" + field.replace("_", "-"), type=int, default=getattr(defaults, field))
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(job_names()))
        return 0
    spark = build_session()
    if args.command == "report":
        ensure_required_columns(spark, args.input, args.format)
        document = report_document(read_tables(spark, args.input, args.format), _params(args))
        write_json_document(document, args.output)
        return 0
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}")
    if args.job not in _NOT_JOBS:
        ensure_required_columns(spark, args.input, args.format)
    job = getattr(jobs, args.job)
    if args.format == "csv":
        plan = getattr(job, "__wrapped__", None)
        if plan is None or list(inspect.signature(plan).parameters)[:2] != ["t", "p"]:
            parser.error(f"{args.job} reads parquet inputs only")
        result = plan(read_tables(spark, args.input, "csv"), _params(args))
    else:
        result = job(spark, args.input, _params(args))
    result.write.mode("errorifexists").parquet(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
