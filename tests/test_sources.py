"""Reading inputs by column name, from parquet and from headed CSV."""

from __future__ import annotations

import os
import tempfile

import pytest

from pitwall.plans.clean import clean_drivers
from pitwall.plans.report import report_document
from pitwall.sources import ensure_required_columns, read_csv_table, read_tables, required_columns_check


def test_required_columns_all_present(spark, sf0001):
    rows = required_columns_check(spark, sf0001).collect()
    assert len(rows) == 25 and all(r.present for r in rows)
    ensure_required_columns(spark, sf0001)


def test_missing_required_column_stops_the_run(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="pitwall-missing-")
    t = read_tables(spark, sf0001)
    for name in ("races", "results", "drivers", "constructors", "driver_standings", "constructor_standings"):
        df = t.get(name)
        if name == "drivers":
            df = df.drop("dob")
        df.write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = {(r.table_name, r.column_name): r.present for r in required_columns_check(spark, folder).collect()}
    assert rows[("drivers", "dob")] is False
    with pytest.raises(ValueError, match="drivers.dob"):
        ensure_required_columns(spark, folder)


def test_csv_binds_by_header_and_handles_quotes(spark):
    folder = tempfile.mkdtemp(prefix="pitwall-csv-")
    path = os.path.join(folder, "drivers.csv")
    # Made-up driver rows: columns out of order, a quoted comma, non-ASCII and \N.
    with open(path, "w", encoding="utf-8") as f:
        f.write('surname,driverId,forename,nationality,dob,url\n')
        f.write('"Pérez, Jr",7,Sergio,Mexican,1990-01-26,http://x\n')
        f.write('Lee\\N,8,\\N,British,\\N,http://y\n')
        f.write('Smith,9,NA,German,unknown,http://z\n')
    df = read_csv_table(spark, path, "drivers")
    got = {r.driverId: r for r in clean_drivers(df).collect()}
    assert got[7].driver == "Sergio Pérez, Jr" and got[7].birth_year == 1990
    assert got[8].surname is None and got[8].forename is None and got[8].birth_year is None
    assert got[9].forename is None


def test_csv_fields_may_hold_line_breaks(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="pitwall-lines-"), "constructors.csv")
    # A made-up name over two lines.
    with open(path, "w", encoding="utf-8") as f:
        f.write('constructorId,name\n1,"Two\nLines"\n2,One\n')
    rows = read_csv_table(spark, path, "constructors", multi_line=True).collect()
    assert {r.constructorId: r.name for r in rows} == {1: "Two\nLines", 2: "One"}


def test_tables_may_be_folders_of_part_files(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="pitwall-folders-")
    t = read_tables(spark, sf0001)
    for name in ("races", "results", "drivers", "constructors", "driver_standings", "constructor_standings"):
        t.get(name).repartition(3).write.parquet(os.path.join(folder, name))
    again = read_tables(spark, folder)
    assert again.results.count() == t.results.count()
    assert sorted(again.drivers.collect()) == sorted(t.drivers.collect())


def test_inferred_and_fixed_schemas_read_the_same_rows(spark, sf0001):
    fixed = read_tables(spark, sf0001)
    inferred = read_tables(spark, sf0001, infer=True)
    for name in ("races", "results", "drivers", "driver_standings"):
        assert fixed.get(name).schema == inferred.get(name).schema
        assert sorted(fixed.get(name).collect()) == sorted(inferred.get(name).collect())


def test_report_from_csv_exports_equals_report_from_parquet(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="pitwall-csv-export-")
    t = read_tables(spark, sf0001)
    for name in ("races", "results", "drivers", "constructors", "driver_standings", "constructor_standings"):
        (
            t.get(name).coalesce(1).write.option("header", True).option("nullValue", "\\N")
            .option("escape", '"').option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False).csv(os.path.join(folder, f"{name}.csv"))
        )
    from_csv = report_document(read_tables(spark, folder, fmt="csv")).first().document
    from_parquet = report_document(t).first().document
    assert from_csv == from_parquet
