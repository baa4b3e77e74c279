"""The nightly run: all eleven reports and updates for one reference day, published together.

Each report is written to its own folder of a new run folder. Only when every report has been
written does one commit publish the run's folders for that day; a failure leaves the previous
publication in place. Rerunning a day publishes the new folders in place of the old ones.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.plans import consulting, defaults, library, payroll, rental, tiers
from talonario.session import shared_root
from talonario.sinks import VersionedTable
from talonario.sinks.tables import write_concurrently
from talonario.sources import load, schema_of

TABLES = ["tenants", "staff", "properties", "professionals", "companies", "engagements",
          "code_lists", "salary_bands", "books", "book_copies", "students", "loans"]
REPORTS = ["tenant_income_bands", "staff_salary_summary", "rent_per_area_by_type",
           "dual_sector_fees", "monthly_fee_summary", "month_fees_vs_salary",
           "salary_raise_update", "book_stock_control", "late_return_fines",
           "payroll_statement", "company_tiers"]


def report_frames(t: dict[str, DataFrame], as_of: date, min_income: int, max_income: int,
                  min_avg, numbered: bool = True) -> dict[str, DataFrame]:
    """The eleven reports for ``as_of`` over tables ``t``, in run order.

    The month fee report comes before the salary raise, and reads the salaries as they were. Numbering
    the stock table runs a job at once; without ``numbered`` it has no control ids.
    """
    return {
        "tenant_income_bands": rental.tenant_income_bands(t["tenants"], min_income, max_income),
        "staff_salary_summary": rental.staff_salary_summary(t["staff"], min_avg),
        "rent_per_area_by_type": rental.rent_per_area_by_type(t["properties"],
                                                              defaults.MIN_RENT_RATIO),
        "dual_sector_fees": consulting.dual_sector_fees(t["professionals"], t["engagements"],
                                                        t["companies"]),
        "monthly_fee_summary": consulting.monthly_fee_summary(
            t["professionals"], t["engagements"], t["code_lists"], as_of, defaults.FEE_MONTH),
        "month_fees_vs_salary": consulting.month_fees_vs_salary(
            t["professionals"], t["engagements"], as_of, defaults.RAISE_MONTH),
        "salary_raise_update": consulting.salary_raise(
            t["professionals"], t["engagements"], as_of, defaults.RAISE_MONTH,
            defaults.RAISE_THRESHOLD),
        "book_stock_control": library.book_stock_control(
            t["books"], t["book_copies"], t["loans"], as_of, defaults.LENDING_EMPLOYEES)
        if numbered else library.book_stock(
            t["books"], t["book_copies"], t["loans"], as_of.year - 2, defaults.LENDING_EMPLOYEES),
        "late_return_fines": library.late_return_fines(
            t["loans"], t["students"], t["code_lists"], t["books"], as_of,
            defaults.DAILY_FINE_RATE),
        "payroll_statement": payroll.payroll_statement(t["professionals"], t["code_lists"],
                                                       t["salary_bands"]),
        "company_tiers": tiers.company_tiers(t["companies"], t["engagements"], as_of),
    }


def nightly_reports(spark: SparkSession, folder: str, root: str, as_of: date,
                    min_income: int, max_income: int, min_avg) -> DataFrame:
    """Write and publish the day's reports under ``root``; return rows per published report."""
    log = VersionedTable(spark, root, schema_of("staff"))
    based_on = log.head()[0]
    run = log.new_folder()
    frames = report_frames(load(spark, folder, *TABLES), as_of, min_income, max_income, min_avg)
    parts = {f"{as_of.isoformat()}/{name}": f"{run}/{name}" for name in frames}

    def writer(rows: DataFrame, path: str):
        return lambda: rows.write.mode("errorifexists").parquet(f"{log.root}/{path}")

    # The reports read the input tables only, never each other's output, so they are written
    # concurrently; the raise writes its own copy and leaves the month report's input as it was.
    write_concurrently({name: writer(rows, f"{run}/{name}") for name, rows in frames.items()})
    log.commit(based_on, parts)
    return published_counts(spark, log, as_of)


def published_counts(spark: SparkSession, log: VersionedTable, as_of: date) -> DataFrame:
    """Rows of each report published for ``as_of``, counted from its folder."""
    counts = None
    for key, path in sorted(log.parts().items()):
        day, name = key.split("/", 1)
        if day != as_of.isoformat():
            continue
        n = spark.read.parquet(f"{log.root}/{path}").agg(F.count(F.lit(1)).alias("n_rows")) \
            .select(F.lit(name).alias("report"), "n_rows")
        counts = n if counts is None else counts.unionByName(n)
    if counts is None:
        return spark.createDataFrame([], "report string, n_rows bigint")
    return counts


def run_nightly_reports(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                        min_income: int = defaults.MIN_INCOME,
                        max_income: int = defaults.MAX_INCOME,
                        min_avg=defaults.MIN_AVG_SALARY, root: str | None = None) -> DataFrame:
    root = root or f"{shared_root(spark)}/talonario/nightly_reports"
    return nightly_reports(spark, folder, root, as_of, min_income, max_income, min_avg)


# The reports in SQL, for checking against an independent engine.
REPORT_SQL = {
    "tenant_income_bands": rental.TENANT_INCOME_BANDS_SQL,
    "staff_salary_summary": rental.STAFF_SALARY_SUMMARY_SQL,
    "rent_per_area_by_type": rental.RENT_PER_AREA_BY_TYPE_SQL,
    "dual_sector_fees": consulting.DUAL_SECTOR_FEES_SQL,
    "monthly_fee_summary": consulting.MONTHLY_FEE_SUMMARY_SQL,
    "month_fees_vs_salary": consulting.MONTH_FEES_VS_SALARY_SQL,
    "salary_raise_update": consulting.SALARY_RAISE_UPDATE_SQL,
    "book_stock_control": library.BOOK_STOCK_CONTROL_SQL,
    "late_return_fines": library.LATE_RETURN_FINES_SQL,
    "payroll_statement": payroll.PAYROLL_STATEMENT_SQL,
    "company_tiers": tiers.COMPANY_TIERS_SQL,
}

NIGHTLY_REPORTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, (SELECT count(*) FROM ({sql})) AS n_rows"
    for name, sql in REPORT_SQL.items())
