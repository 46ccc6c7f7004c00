"""Input tables: the columns each job may read, with their types.

Raw exports carry numbers the jobs need as text (points, positions, wins and
birth dates), so those columns stay strings here and are coerced by the
cleaning plans. Columns are bound by name, never by position.
"""

from __future__ import annotations

TABLE_COLUMNS: dict[str, tuple[tuple[str, str], ...]] = {
    "races": (
        ("raceId", "bigint"), ("year", "int"), ("round", "int"), ("circuitId", "bigint"),
        ("name", "string"), ("date", "string"), ("time", "string"), ("url", "string"),
        ("seriesId", "bigint"),
    ),
    "results": (
        ("resultId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"),
        ("constructorId", "bigint"), ("number", "string"), ("grid", "int"),
        ("position", "string"), ("positionText", "string"), ("positionOrder", "int"),
        ("points", "string"), ("laps", "int"), ("time", "string"),
        ("milliseconds", "string"), ("fastestLap", "string"), ("rank", "string"),
        ("fastestLapTime", "string"), ("fastestLapSpeed", "string"), ("statusId", "bigint"),
    ),
    "drivers": (
        ("driverId", "bigint"), ("driverRef", "string"), ("number", "string"),
        ("code", "string"), ("forename", "string"), ("surname", "string"),
        ("dob", "string"), ("nationality", "string"), ("url", "string"),
    ),
    "constructors": (
        ("constructorId", "bigint"), ("constructorRef", "string"), ("name", "string"),
        ("nationality", "string"), ("url", "string"),
    ),
    "driver_standings": (
        ("driverStandingsId", "bigint"), ("raceId", "bigint"), ("driverId", "bigint"),
        ("points", "string"), ("position", "int"), ("positionText", "string"),
        ("wins", "string"),
    ),
    "constructor_standings": (
        ("constructorStandingsId", "bigint"), ("raceId", "bigint"),
        ("constructorId", "bigint"), ("points", "string"), ("position", "string"),
        ("positionText", "string"), ("wins", "int"),
    ),
}

# Lookup tables that single jobs read besides the six inputs.
LOOKUP_COLUMNS: dict[str, str] = {
    "circuits": "circuitId bigint, name string, country string, lat double, lng double",
    "status": "statusId bigint, status string",
}

# Columns the analyses cannot run without, per input table.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "races": ("raceId", "year", "round", "name"),
    "results": ("raceId", "driverId", "constructorId", "position", "points"),
    "drivers": ("driverId", "forename", "surname", "nationality", "dob"),
    "constructors": ("constructorId", "name", "nationality"),
    "driver_standings": ("raceId", "driverId", "points", "wins"),
    "constructor_standings": ("raceId", "constructorId", "points", "position"),
}

INPUT_TABLES: tuple[str, ...] = tuple(REQUIRED_COLUMNS)
