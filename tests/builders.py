"""Small input tables built row by row for rule tests.

Rows are dicts keyed by column name; absent columns are null. Every table
gets its full raw schema, text columns included, as the exports carry them.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from pitwall.schemas import INPUT_TABLES, TABLE_COLUMNS
from pitwall.sources import Tables, table_schema


def frame(spark: SparkSession, table: str, rows: list[dict]):
    names = [n for n, _ in TABLE_COLUMNS[table]]
    unknown = {k for r in rows for k in r} - set(names)
    if unknown:
        raise KeyError(f"{table} has no columns {sorted(unknown)}")
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, table_schema(table))


def tables(spark: SparkSession, **rows: list[dict]) -> Tables:
    """Tables from rows; every input not given is empty."""
    return Tables(**{t: frame(spark, t, rows.get(t, [])) for t in INPUT_TABLES})


def race(race_id: int, year: int, rnd: int, name: str | None = None) -> dict:
    return {"raceId": race_id, "year": year, "round": rnd, "name": name or f"Race {race_id}"}


def driver(driver_id: int, forename="Ann", surname=None, nationality="British", dob="1980-01-01") -> dict:
    return {
        "driverId": driver_id,
        "forename": forename,
        "surname": surname if surname is not None else f"Driver{driver_id}",
        "nationality": nationality,
        "dob": dob,
    }


def constructor(constructor_id: int, name: str | None = "") -> dict:
    return {
        "constructorId": constructor_id,
        "constructorRef": f"c{constructor_id}",
        "name": (f"Team {constructor_id}" if name == "" else name),
        "nationality": "British",
    }


def result(result_id, race_id, driver_id, constructor_id, position, points) -> dict:
    return {
        "resultId": result_id,
        "raceId": race_id,
        "driverId": driver_id,
        "constructorId": constructor_id,
        "position": position,
        "points": points,
        "positionOrder": 1,
        "statusId": 1,
    }


def driver_standing(sid, race_id, driver_id, points, wins="0", position=1) -> dict:
    return {
        "driverStandingsId": sid,
        "raceId": race_id,
        "driverId": driver_id,
        "points": points,
        "wins": wins,
        "position": position,
    }


def constructor_standing(sid, race_id, constructor_id, points, position) -> dict:
    return {
        "constructorStandingsId": sid,
        "raceId": race_id,
        "constructorId": constructor_id,
        "points": points,
        "position": position,
        "wins": 0,
    }
