"""Stored tables: commits, replacement, appends through aliases, restartable and incremental loads."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.errors import PySparkException

from talonario.plans import consulting, defaults, library, payroll, tiers
from talonario.sinks.tables import (append_by_position, create_empty_table, create_table_as,
                                    register_alias)
from talonario.sources import read_table, schema_of


def scratch() -> str:
    return tempfile.mkdtemp(prefix="talonario-test-")


def test_create_twice_fails_and_append_doubles(spark, sf0001):
    path = scratch() + "/stock"
    rows = library.book_stock_control(read_table(spark, sf0001, "books"),
                                      read_table(spark, sf0001, "book_copies"),
                                      read_table(spark, sf0001, "loans"), dt.date(2024, 6, 15),
                                      (150, 180, 190))
    n = create_table_as(rows, path).count()
    with pytest.raises(PySparkException):
        create_table_as(rows, path)
    ids = [r.control_id for r in spark.read.parquet(path).orderBy("control_id").collect()]
    assert ids == list(range(1, n + 1))

    location = scratch() + "/payroll"
    create_empty_table(spark, "payroll_twice", payroll.STATEMENT_DDL, location)
    register_alias(spark, "syn_payroll_twice", "payroll_twice")
    statements = payroll.payroll_statement(read_table(spark, sf0001, "professionals"),
                                           read_table(spark, sf0001, "code_lists"),
                                           read_table(spark, sf0001, "salary_bands"))
    payroll.append_statements(statements, "syn_payroll_twice")
    payroll.append_statements(statements, "syn_payroll_twice")
    assert spark.table("syn_payroll_twice").count() == 2 * statements.count()


def test_append_maps_by_position(spark):
    create_empty_table(spark, "positional", "a string, b bigint, c int", scratch() + "/pos")
    register_alias(spark, "pos_alias", "positional")
    rows = spark.createDataFrame([("7", "x")], "first string, second string")
    append_by_position(rows, "pos_alias", ["b", "a"])
    assert [tuple(r) for r in spark.table("positional").collect()] == [("x", 7, None)]


def test_stock_continue_ids(spark, sf0001):
    rows = library.run_book_stock_control_continue(spark, sf0001)
    ids = [r.control_id for r in rows.collect()]
    assert ids == list(range(1, len(ids) + 1))
    years = sorted({r.period_year for r in rows.collect()})
    assert years == [2020, 2021, 2022]


def _split_by_recorded(engagements, cut):
    return engagements.where(engagements.recorded_at <= cut), engagements


def test_stock_table_goes_on_where_it_stopped(spark, sf0001):
    days, root = library.STOCK_RUNS, scratch() + "/stock"
    library.run_book_stock_control_continue(spark, sf0001, days[:2], root=root)
    resumed = library.run_book_stock_control_continue(spark, sf0001, days, root=root).collect()
    assert resumed == library.run_book_stock_control_continue(spark, sf0001, days).collect()
    assert [r.control_id for r in resumed] == list(range(1, len(resumed) + 1))


def test_created_tables_are_not_created_twice(spark, sf0001):
    root = scratch()
    for month in (4, 5):
        assert consulting.run_monthly_fee_summary(spark, sf0001, month=month, root=root).count() > 0
    library.run_book_stock_control(spark, sf0001, root=root)
    with pytest.raises(PySparkException):
        consulting.run_monthly_fee_summary(spark, sf0001, month=4, root=root)
    with pytest.raises(PySparkException):
        library.run_book_stock_control(spark, sf0001, root=root)


def test_stored_payroll_is_read_in_order(spark):
    table = "ordered_payroll"
    create_empty_table(spark, table, f"{payroll.STATEMENT_DDL}, stated_rate decimal(5,4)",
                       scratch() + "/payroll")
    cases = [("4", "B", 9, None), ("3", "A", 5, None), ("2", "A", 5, "0.1"), ("1", "A", 7, None),
             ("5", "A", 5, "0")]
    for key, profession, salary, rate in cases:  # a file each
        spark.sql(f"INSERT INTO {table} VALUES ('{key}', '', '{profession}', '', {salary}, "
                  f"{rate or 0}, 0, 0, 0, 0, {rate or 'NULL'})")
    got = [r.national_id for r in payroll.in_statement_order(spark.table(table)).collect()]
    assert got == ["1", "5", "2", "3", "4"]


@pytest.mark.parametrize("name", ["company_tiers", "late_return_fines"])
def test_views_see_appended_files(spark, sf0001, name):
    folder = scratch()
    grows = {"company_tiers": "engagements", "late_return_fines": "loans"}[name]
    tables = {"company_tiers": ["companies", "engagements"],
              "late_return_fines": ["loans", "students", "code_lists", "books"]}[name]
    for t in tables:
        read_table(spark, sf0001, t).write.parquet(f"{folder}/{t}.parquet")
    module, report = {"company_tiers": (tiers, tiers.company_tiers),
                      "late_return_fines": (library, library.late_return_fines)}[name]
    rate = () if name == "company_tiers" else (defaults.DAILY_FINE_RATE,)
    view = getattr(module, f"run_{name}")(spark, folder, view=f"live_{name}")
    before = view.collect()
    for _ in range(2):
        fresh = report(*[spark.read.parquet(f"{folder}/{t}.parquet") for t in tables],
                       defaults.AS_OF, *rate)
        live = spark.table(f"live_{name}")
        assert live.dtypes == fresh.dtypes
        assert sorted(map(repr, live.collect())) == sorted(map(repr, fresh.collect()))
        read_table(spark, sf0001, grows).write.mode("append").parquet(f"{folder}/{grows}.parquet")
    assert sorted(map(repr, spark.table(f"live_{name}").collect())) != sorted(map(repr, before))
