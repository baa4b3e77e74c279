"""Jobs that continue stored tables, and runs that stop half way."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from talonario.functions import grouped_decimal, percent_text
from talonario.plans import (consulting, ledger, library, nightly_load, payroll, payroll_cycle, printing, rental,
                              tiers)
from talonario.sinks.tables import alias_target, aliased_table
from talonario.sources import read_table
from tests.compare import normalised
from tests.test_reports import table

D, T = dt.date, dt.datetime


def rows_of(df):
    return normalised(tuple(r) for r in df.collect())


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="talonario-cycle-") + "/cycle"


def test_payroll_cycle_stopped_and_run_year_by_year(spark, sf0001, root, monkeypatch):
    whole = rows_of(payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2021, 2023))
    payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2021, 2021, root)

    def stop(*_, **__):
        raise RuntimeError("stopped between raise and statements")

    with monkeypatch.context() as patched:
        patched.setattr(payroll, "unsorted_statements", stop)
        with pytest.raises(RuntimeError):
            payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2021, 2022, root)
    payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2022, 2022, root)
    payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2021, 2022, root)
    assert rows_of(payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2023, 2023, root)) == whole
    with pytest.raises(ValueError):
        payroll_cycle.run_yearly_payroll_cycle(spark, sf0001, 2020, 2020, root)


def test_payroll_table_is_continued_through_its_alias(spark, sf0001, root):
    once = payroll.run_payroll_statement(spark, sf0001, root).count()
    table_name = next(t.name for t in spark.catalog.listTables() if t.name.startswith("payroll_statement_")
                      and spark.table(t.name).count() == once and root in spark.sql(
                          f"DESCRIBE TABLE EXTENDED {t.name}").where("col_name = 'Location'").first()["data_type"])
    alias = "payroll_" + table_name.rsplit("_", 1)[-1]
    assert alias_target(spark, alias)["table"] == table_name
    # A later program run starts with a catalog that knows neither the table nor the view.
    spark.sql(f"DROP TABLE {table_name}")
    spark.catalog.dropTempView(alias)
    assert payroll.run_payroll_statement(spark, sf0001, root).count() == 2 * once
    assert aliased_table(spark, alias) == table_name


def test_raise_and_current_loans_continue_their_tables(spark, sf0001, root):
    args = {"as_of": D(2024, 6, 15), "root": root}
    first = consulting.run_salary_raise_update(spark, sf0001, **args)
    again = consulting.run_salary_raise_update(spark, sf0001, **args)
    assert again.agg(F.sum("salary")).first()[0] > first.agg(F.sum("salary")).first()[0]
    loans = library.run_loans_current_version(spark, sf0001, root + "-loans")
    assert rows_of(library.run_loans_current_version(spark, sf0001, root + "-loans")) == rows_of(loans)


def test_ledger_loaded_in_steps(spark, sf0001, root):
    books, loans = read_table(spark, sf0001, "books"), read_table(spark, sf0001, "loans")
    whole = rows_of(ledger.run_late_fine_ledger(spark, sf0001))
    stored = ledger.VersionedTable(spark, root, ledger.ledger_schema())
    for day in (D(2020, 5, 1), D(2021, 5, 1), D(2021, 5, 2), D(2023, 1, 1), D(2030, 1, 1)):
        known = loans.where(F.col("recorded_at") < F.lit(day).cast("timestamp_ntz"))
        for _ in range(2):
            ledger.post_fines(stored, known, books, Decimal("0.03"))
    assert rows_of(stored.read()) == whole


def test_fine_moves_to_another_student(spark, root):
    versions = [{"loan_id": 1, "book_id": 1, "student_id": s, "due_date": D(2020, 1, 1), "returned_date": r,
                 "recorded_at": T(2020, 2, n)} for n, (s, r) in enumerate(
        [(5, D(2020, 1, 11)), (6, D(2020, 1, 21)), (6, D(2020, 1, 1))], 1)]
    stored = ledger.VersionedTable(spark, root, ledger.ledger_schema())
    ledger.post_fines(stored, table(spark, "loans", versions), table(spark, "books", [{"book_id": 1, "price": 100}]),
                      Decimal("0.03"))
    assert [(r.recorded_at.day, r.student_id, r.amount) for r in stored.read().orderBy("recorded_at", "student_id").collect()] \
        == [(1, 5, 30), (2, 5, -30), (2, 6, 60), (3, 6, -60)]


def test_nightly_load_publishes_nothing_when_a_report_fails(spark, sf0001, root, monkeypatch):
    def fail(*_, **__):
        return spark.range(1).select(F.raise_error(F.lit("report failed")).alias("x"))

    with monkeypatch.context() as patched:
        patched.setattr(rental, "staff_salary_summary", fail)
        with pytest.raises(RuntimeError):
            nightly_load.run_nightly_load_and_report(spark, sf0001, root=root)
    log = nightly_load.VersionedTable(spark, root, nightly_load.schema_of("staff"))
    assert log.head()[0] == 0
    nightly_load.run_nightly_load_and_report(spark, sf0001, root=root)
    assert len(log.parts()) == 1 + 12 + 11


def test_changed_rows_pair_repeated_rows_one_to_one(spark):
    ours = spark.createDataFrame([(1, None, 0.1)] * 3 + [(2, "a", 1.0)], "i int, s string, d double")
    raw = spark.createDataFrame([(1, None, 0.1 + 1e-13), (3, "a", 1.0)] + [(2, "a", 1.0)] * 5, "i int, s string, d double")
    assert tuple(nightly_load.changed_rows(ours, raw).first()) == (4, 7, 2)
    assert tuple(nightly_load.changed_rows(ours.limit(0), raw.limit(0)).first()) == (0, 0, 0)


def test_number_texts(spark):
    values = spark.createDataFrame([(Decimal(v),) for v in ("1234.5", "0.5", "0", "-0.25", "100", "1234567.891")], "v decimal(12,3)")
    got = values.select(grouped_decimal(F.col("v")), percent_text(F.col("v"))).collect()
    assert [r[0] for r in got] == ["1.234,50", ",50", ",00", "-,25", "100,00", "1.234.567,89"]
    assert [r[1] for r in got] == ["1234.5%", "0.5%", "0%", "-0.25%", "100%", "1234567.89%"]


def test_lines_follow_the_order_with_ties_and_nulls(spark):
    rows = spark.createDataFrame([(3, "b"), (1, "z"), (3, "a"), (None, "x"), (3, "a")], "price int, name string")
    names = spark.createDataFrame([("é",), ("Z",), ("a",)], "name string")
    got = printing.numbered_lines({"prices": (rows, -F.col("price")), "names": (names, F.col("name"))})
    assert [tuple(r) for r in got.orderBy("report", "line_no").collect()] == [
        ("names", 1, "Z"), ("names", 2, "a"), ("names", 3, "é"), ("prices", 1, ";x"), ("prices", 2, "$3;a"),
        ("prices", 3, "$3;a"), ("prices", 4, "$3;b"), ("prices", 5, "$1;z")]


def test_reports_come_in_their_order(spark, sf001):
    """The collected order of each sorted report, where equal rows may stand in any order."""
    names = [r.full_name for r in rental.run_tenant_income_bands(spark, sf001).collect()]
    assert names == sorted(names)
    ratios = [r.rent_per_m2 for r in rental.run_rent_per_area_by_type(spark, sf001).collect()]
    assert ratios == sorted(ratios, reverse=True)
    returned = [r.returned_date[6:] + r.returned_date[3:5] + r.returned_date[:2]
                for r in library.run_late_return_fines(spark, sf001).collect()]
    assert returned == sorted(returned, reverse=True) and len(set(returned)) < len(returned)
    companies = [r.company for r in tiers.run_company_tiers(spark, sf001).collect()]
    assert companies == sorted(companies)


def test_small_rebates_print_alike_everywhere(spark):
    tables = [table(spark, "loans", [{"loan_id": 1, "book_id": 1, "student_id": 1, "due_date": D(2022, 1, 1),
                                      "returned_date": D(2022, 1, 5), "recorded_at": T(2022, 2, 1)}]),
              table(spark, "students", [{"student_id": 1, "given": "a", "programme_id": 1}]),
              table(spark, "code_lists", [{"list_name": "programme", "code": 1, "name": "p"},
                                          {"list_name": "fine_rebate", "code": 1, "pct": Decimal("0.5")}]),
              table(spark, "books", [{"book_id": 1, "title": "t", "price": 1000}])]
    args = (*tables, D(2024, 6, 15), Decimal("0.03"))
    folder = tempfile.mkdtemp(prefix="talonario-rebate-")
    for name, rows in zip(("loans", "students", "code_lists", "books"), tables):
        rows.write.parquet(f"{folder}/{name}.parquet")
    assert library.late_return_fines(*args).first().rebate_pct == "0.5%"
    assert library.run_late_return_fines(spark, folder, view="rebates").first().rebate_pct == "0.5%"
    assert ";0.5%;" in library.late_fine_notices(*args).first().notice
