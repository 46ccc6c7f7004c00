"""DuckDB reference queries for the jobs, kept beside the plans as .sql files.

Each `sql/{job}.sql` states in plain SQL what the job of that name returns,
written on top of the shared cleaned inputs in `sql/cleaned_inputs.sql`. The
queries expect the six raw inputs registered as views under their table
names. They are the independent check the tests compare the Spark plans with.
"""

from __future__ import annotations

from importlib import resources

_SQL = resources.files("pitwall.plans") / "sql"
_BASE = "cleaned_inputs"


def reference_names() -> list[str]:
    """Names of the jobs that have a reference query."""
    names = [p.name[:-4] for p in _SQL.iterdir() if p.name.endswith(".sql")]
    return sorted(n for n in names if n != _BASE)


def reference_sql(name: str) -> str:
    """The full DuckDB query for job `name`, shared inputs included."""
    base = (_SQL / f"{_BASE}.sql").read_text(encoding="utf-8")
    query = (_SQL / f"{name}.sql").read_text(encoding="utf-8").rstrip().rstrip(";")
    return f"WITH\n{base}\nSELECT * FROM (\n{query}\n) AS reference"
