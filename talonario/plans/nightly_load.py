"""The nightly load: validate all raw tables, run the reports on what was accepted, publish both at once."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.plans import defaults, nightly
from talonario.session import shared_root
from talonario.sinks import VersionedTable
from talonario.sinks.tables import write_concurrently
from talonario.sources import load, schema_of
from talonario.sources.ingest import (code_list_checks, engagement_checks, ingest_table, loan_checks,
                                      read_loaded)

CHECKS = {"engagements": engagement_checks, "loans": loan_checks, "code_lists": code_list_checks}


def changed_rows(report: DataFrame, raw: DataFrame) -> DataFrame:
    """``n_rows, n_rows_raw, n_changed``: rows of each side, and rows of ``report`` without a partner.

    Equal rows are paired one to one. Every column of ``report`` is compared, floating-point values to nine
    digits. Rows are counted per task before they meet, so a row repeated very often stays small.
    """
    def counted(rows: DataFrame, own: int) -> DataFrame:
        return rows.select(*[F.format_string("%.8e", F.col(c)).alias(c) if kind == "double" else F.col(c)
                             for c, kind in report.dtypes], F.lit(own).alias("_own"))

    groups = counted(report, 1).unionByName(counted(raw, 0)).groupBy(*report.columns).agg(
        F.sum("_own").alias("_n"), F.sum(1 - F.col("_own")).alias("_n_raw"))
    return groups.agg(*[F.coalesce(F.sum(value), F.lit(0)).alias(name) for name, value in (
        ("n_rows", F.col("_n")), ("n_rows_raw", F.col("_n_raw")),
        ("n_changed", F.greatest(F.col("_n") - F.col("_n_raw"), F.lit(0))))])


def nightly_load_and_report(spark: SparkSession, folder: str, root: str, as_of: date,
                            min_income: int, max_income: int, min_avg) -> DataFrame:
    """Load, report and publish under ``root``; return how the cleaning changed each report.

    Accepted and quarantined rows of each table, each report and the comparison go to folders of their
    own. One commit publishes them all for ``as_of``, and only when everything before it succeeded.
    """
    log = VersionedTable(spark, root, schema_of("staff"))
    based_on = log.head()[0]
    run = log.new_folder()
    out = f"{log.root}/{run}"
    write_concurrently({name: lambda name=name: ingest_table(spark, folder, name, f"{out}/tables",
                                                             CHECKS.get(name))
                        for name in nightly.TABLES})
    accepted = {name: read_loaded(spark, f"{out}/tables/{name}", name) for name in nightly.TABLES}
    parameters = (as_of, min_income, max_income, min_avg)
    reports = nightly.report_frames(accepted, *parameters)
    write_concurrently({name: lambda name=name: reports[name].write.mode("errorifexists")
                        .parquet(f"{out}/reports/{name}") for name in reports})

    raw_tables = load(spark, folder, *nightly.TABLES)
    raw = nightly.report_frames(raw_tables, *parameters, numbered=False)
    rows = None
    for name in nightly.REPORTS:
        stored = spark.read.parquet(f"{out}/reports/{name}").drop("control_id")
        own = changed_rows(stored, raw[name]).select(F.lit(name).alias("report"), "*")
        rows = own if rows is None else rows.unionByName(own)
    rows.write.mode("errorifexists").parquet(f"{out}/changes")
    day = as_of.isoformat()
    log.commit(based_on, {f"{day}/changes": f"{run}/changes"}
               | {f"{day}/tables/{name}": f"{run}/tables/{name}" for name in nightly.TABLES}
               | {f"{day}/reports/{name}": f"{run}/reports/{name}" for name in nightly.REPORTS})
    return spark.read.parquet(f"{log.root}/{log.parts()[f'{day}/changes']}")


def run_nightly_load_and_report(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                                min_income: int = defaults.MIN_INCOME,
                                max_income: int = defaults.MAX_INCOME,
                                min_avg=defaults.MIN_AVG_SALARY, root: str | None = None) -> DataFrame:
    root = root or f"{shared_root(spark)}/talonario/nightly_load"
    return nightly_load_and_report(spark, folder, root, as_of, min_income, max_income, min_avg)


# -- the same comparison in SQL, for checking against an independent engine ----------------------

def _changes_sql() -> str:
    def keyed(name: str, key: str) -> str:
        return (f"{name} AS (SELECT * FROM (SELECT DISTINCT * FROM {name}) WHERE {key} IS NOT NULL "
                f"QUALIFY count(*) OVER (PARTITION BY {key}) = 1)")

    clean = ",\n".join([
        keyed("tenants", "id_number"), keyed("staff", "staff_id"), keyed("properties", "property_id"),
        keyed("professionals", "professional_id"), keyed("companies", "company_id"),
        keyed("salary_bands", "band_id"), keyed("books", "book_id"), keyed("book_copies", "copy_id"),
        keyed("students", "student_id"),
        "engagements AS (SELECT DISTINCT * FROM engagements WHERE end_date IS NULL OR end_date >= start_date)",
        "loans AS (SELECT DISTINCT * FROM loans WHERE coalesce(due_date >= start_date, true) "
        "AND coalesce(returned_date >= start_date, true))",
        "code_lists AS (SELECT DISTINCT * FROM code_lists WHERE list_name IS NOT NULL AND code IS NOT NULL)"])
    parts = []
    for name, sql in nightly.REPORT_SQL.items():
        if name == "book_stock_control":
            sql = f"SELECT * EXCLUDE (control_id) FROM ({sql})"
        if name == "rent_per_area_by_type":
            sql = f"SELECT * REPLACE (printf('%.8e', rent_per_m2) AS rent_per_m2) FROM ({sql})"
        cleaned = f"(WITH {clean} SELECT * FROM ({sql}))"
        parts.append(f"""SELECT '{name}' AS report, (SELECT count(*) FROM {cleaned}) AS n_rows,
       (SELECT count(*) FROM ({sql})) AS n_rows_raw,
       (SELECT count(*) FROM (SELECT * FROM {cleaned} EXCEPT ALL SELECT * FROM ({sql}))) AS n_changed""")
    return "\nUNION ALL\n".join(parts)


NIGHTLY_LOAD_AND_REPORT_SQL = _changes_sql()
