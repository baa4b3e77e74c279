"""Payroll statements: salary, commission, salary-band fee and transport bonus per professional."""

from __future__ import annotations

from decimal import Decimal
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from talonario.functions import decode, join_parts, title_case
from talonario.operators import band_lookup, code_names, overlapping_bands
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import (alias_target, append_by_position, create_empty_table,
                                    register_alias)
from talonario.sources import read_table

# Monthly transport bonus by exact contract name (case and spaces matter).
TRANSPORT_BONUS = {
    "Indefinido Jornada Completa": 150000,
    "Indefinido Jornada Parcial": 120000,
    "Plazo fijo": 60000,
    "Honorarios": 50000,
}

STATEMENT_COLUMNS = ["national_id", "full_name", "profession", "insurer", "base_salary",
                     "commission_rate", "commission", "fee", "transport_bonus", "total_pay"]
STATEMENT_DDL = ("national_id string, full_name string, profession string, insurer string, "
                 "base_salary bigint, commission_rate decimal(5,4), commission bigint, fee bigint, "
                 "transport_bonus bigint, total_pay bigint")


def _whole(amount: Column) -> Column:
    return F.round(amount, 0).cast("long")


def payroll_statement(professionals: DataFrame, code_lists: DataFrame,
                      salary_bands: DataFrame) -> DataFrame:
    """The pay statements of :func:`unsorted_statements` in statement order."""
    return in_statement_order(unsorted_statements(professionals, code_lists, salary_bands))


def unsorted_statements(professionals: DataFrame, code_lists: DataFrame,
                        salary_bands: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One pay statement per professional with a known profession, insurer and contract.

    The band fee is ``salary x pct / 100`` of the band holding the salary (null when none does);
    the total rounds the sum of the unrounded parts, so it may differ by one from the sum of the
    rounded parts shown. ``stated_rate`` is the commission rate as recorded, null if none; the order
    of the statements depends on it. ``keep`` names columns of ``professionals`` to put in front.
    """
    named = professionals \
        .join(code_names(code_lists, "profession", "profession", "profession_id"), "profession_id") \
        .join(code_names(code_lists, "insurer", "insurer", "insurer_id"), "insurer_id") \
        .join(code_names(code_lists, "contract", "contract", "contract_id"), "contract_id")
    banded = band_lookup(named, F.col("salary"), salary_bands, keep=("pct",))
    salary = F.col("salary").cast("decimal(20,0)")
    rate = F.coalesce(F.col("commission_rate"), F.lit(Decimal("0")).cast("decimal(5,4)"))
    commission = salary * rate
    fee = salary * F.col("pct") / F.lit(100)
    bonus = decode(F.col("contract"), TRANSPORT_BONUS, 0).cast("long")
    total = salary + commission + fee + bonus
    return banded.select(
        *keep, "national_id",
        title_case(join_parts(F.col("given"), " ", F.col("paternal"), " ", F.col("maternal")))
        .alias("full_name"),
        "profession", "insurer",
        F.col("salary").alias("base_salary"),
        rate.cast("decimal(5,4)").alias("commission_rate"),
        _whole(commission).alias("commission"),
        _whole(fee).alias("fee"),
        bonus.alias("transport_bonus"),
        _whole(total).alias("total_pay"),
        F.col("commission_rate").alias("stated_rate"),
    )


def payroll_totals_by_profession(statements: DataFrame) -> DataFrame:
    """Statements, salaries, pay and statements without a band per profession and insurer."""
    return statements.groupBy("profession", "insurer").agg(
        F.count(F.lit(1)).alias("n_professionals"),
        F.sum("base_salary").alias("total_salary"),
        F.sum("total_pay").alias("total_pay"),
        F.count_if(F.col("fee").isNull()).alias("n_without_band"),
    )


def payroll_band_distribution(professionals: DataFrame, salary_bands: DataFrame) -> DataFrame:
    """Professionals with a known salary per salary band, and in no band (null band_id)."""
    known = professionals.where(F.col("salary").isNotNull()).select("salary")
    placed = band_lookup(known, F.col("salary"), salary_bands, keep=())
    return placed.groupBy("band_id").agg(
        F.count(F.lit(1)).alias("n_professionals"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
    )


def salary_band_overlap_check(salary_bands: DataFrame) -> DataFrame:
    """Problems of the band table: overlapping pairs of bands, and bands with lo above hi."""
    overlaps = overlapping_bands(salary_bands).withColumn("problem", F.lit("overlap"))
    empty = salary_bands.where(F.col("lo") > F.col("hi")).select(
        F.col("band_id").alias("band_a"), F.lit(None).cast("int").alias("band_b"),
        F.lit(None).cast("long").alias("overlap_lo"), F.lit(None).cast("long").alias("overlap_hi"),
        F.lit("empty").alias("problem"))
    return overlaps.unionByName(empty)


def append_statements(statements: DataFrame, alias: str) -> None:
    """Append statement rows through the payroll table's alias, by position onto its columns."""
    append_by_position(statements, alias, statements.columns)


def in_statement_order(stored: DataFrame) -> DataFrame:
    """Stored statements by profession, highest salary first, stated rate and national id."""
    return stored.orderBy(F.col("profession").asc_nulls_last(),
                          F.col("base_salary").desc_nulls_last(),
                          F.col("stated_rate").asc_nulls_last(),
                          F.col("national_id").asc_nulls_last()).select(*STATEMENT_COLUMNS)


def statement_schema(with_period: bool) -> StructType:
    ddl = ("period string, " if with_period else "") + STATEMENT_DDL
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def restartable_payroll(statements: DataFrame, table: VersionedTable, period: str) -> DataFrame:
    """Replace one period's statements in ``table`` atomically and return that period's rows.

    The rows go into a new folder; one commit then points the period at it. A run stopped before
    the commit changes nothing, and a rerun replaces the period as a whole, never adding to it.
    """
    tagged = statements.select(F.lit(period).alias("period"), *STATEMENT_COLUMNS)
    table.replace_values(tagged, "period", [period])
    return table.read(values=[period])


# -- jobs over a folder of tables ----------------------------------------------------------------

def _statements(spark: SparkSession, folder: str) -> DataFrame:
    return unsorted_statements(read_table(spark, folder, "professionals"),
                               read_table(spark, folder, "code_lists"),
                               read_table(spark, folder, "salary_bands"))


def run_payroll_statement(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Append the statements to the payroll table through its alias and return the table sorted.

    The table lies under ``root``, or in a new place. Its alias is kept in the shared folder, so a later
    program run with the same ``root`` adds to the same table. The table also keeps the stated
    commission rate, which the order depends on: files have none.
    """
    root = (root or run_folder(spark, "payroll_statement")).rstrip("/")
    suffix = sha256(root.encode()).hexdigest()[:12]
    table, alias = f"payroll_statement_{suffix}", f"payroll_{suffix}"
    if not alias_target(spark, alias):
        create_empty_table(spark, table, f"{STATEMENT_DDL}, stated_rate decimal(5,4)",
                           f"{root}/payroll")
        register_alias(spark, alias, table)
    append_statements(_statements(spark, folder), alias)
    return in_statement_order(spark.table(alias))


PAYROLL_PERIOD = "2024-06"


def run_payroll_statement_restart(spark: SparkSession, folder: str,
                                  period: str = PAYROLL_PERIOD,
                                  root: str | None = None) -> DataFrame:
    """Replace the period's statements in the table under ``root``, or in a new one."""
    root = root or f"{run_folder(spark, 'payroll_statement_restart')}/payroll"
    table = VersionedTable(spark, root, statement_schema(with_period=True))
    return restartable_payroll(_statements(spark, folder), table, period)


def run_payroll_totals_by_profession(spark: SparkSession, folder: str) -> DataFrame:
    return payroll_totals_by_profession(_statements(spark, folder))


def run_payroll_band_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return payroll_band_distribution(read_table(spark, folder, "professionals"),
                                     read_table(spark, folder, "salary_bands"))


def run_salary_band_overlap_check(spark: SparkSession, folder: str) -> DataFrame:
    return salary_band_overlap_check(read_table(spark, folder, "salary_bands"))


# -- the same reports in SQL, for checking against an independent engine ------------------------

_STATEMENT_CTE = r"""
WITH named AS (
    SELECT p.*, pr.name AS profession, i.name AS insurer, c.name AS contract,
           (SELECT b.pct FROM salary_bands b WHERE p.salary BETWEEN b.lo AND b.hi) AS pct
    FROM professionals p
    JOIN (SELECT DISTINCT * FROM code_lists) pr ON pr.list_name = 'profession' AND pr.code = p.profession_id
    JOIN (SELECT DISTINCT * FROM code_lists) i ON i.list_name = 'insurer' AND i.code = p.insurer_id
    JOIN (SELECT DISTINCT * FROM code_lists) c ON c.list_name = 'contract' AND c.code = p.contract_id
), statements AS (
    SELECT national_id,
           array_to_string(list_transform(regexp_extract_all(
               coalesce(given, '') || ' ' || coalesce(paternal, '') || ' ' || coalesce(maternal, ''),
               '[\p{L}\p{N}]+|[^\p{L}\p{N}]+'), lambda w: upper(w[1]) || lower(w[2:])), '') AS full_name,
           profession, insurer, salary AS base_salary,
           CAST(coalesce(commission_rate, 0) AS DECIMAL(5,4)) AS commission_rate,
           CAST(round(salary * coalesce(commission_rate, 0)) AS BIGINT) AS commission,
           CAST(round(salary * pct / 100) AS BIGINT) AS fee,
           CAST(CASE contract WHEN 'Indefinido Jornada Completa' THEN 150000
                WHEN 'Indefinido Jornada Parcial' THEN 120000 WHEN 'Plazo fijo' THEN 60000
                WHEN 'Honorarios' THEN 50000 ELSE 0 END AS BIGINT) AS transport_bonus,
           CAST(round(salary + salary * coalesce(commission_rate, 0) + salary * pct / 100
                + CASE contract WHEN 'Indefinido Jornada Completa' THEN 150000
                  WHEN 'Indefinido Jornada Parcial' THEN 120000 WHEN 'Plazo fijo' THEN 60000
                  WHEN 'Honorarios' THEN 50000 ELSE 0 END) AS BIGINT) AS total_pay
    FROM named
)
"""

PAYROLL_STATEMENT_SQL = _STATEMENT_CTE + "SELECT * FROM statements"

PAYROLL_STATEMENT_RESTART_SQL = _STATEMENT_CTE + f"SELECT '{PAYROLL_PERIOD}' AS period, * FROM statements"

PAYROLL_TOTALS_BY_PROFESSION_SQL = _STATEMENT_CTE + """
SELECT profession, insurer, count(*) AS n_professionals, CAST(sum(base_salary) AS BIGINT) AS total_salary,
       CAST(sum(total_pay) AS BIGINT) AS total_pay, count(*) FILTER (WHERE fee IS NULL) AS n_without_band
FROM statements GROUP BY 1, 2
"""

PAYROLL_BAND_DISTRIBUTION_SQL = """
SELECT (SELECT b.band_id FROM salary_bands b WHERE p.salary BETWEEN b.lo AND b.hi) AS band_id,
       count(*) AS n_professionals, min(salary) AS min_salary, max(salary) AS max_salary
FROM professionals p WHERE salary IS NOT NULL GROUP BY 1
"""

SALARY_BAND_OVERLAP_CHECK_SQL = """
SELECT a.band_id AS band_a, b.band_id AS band_b, greatest(a.lo, b.lo) AS overlap_lo,
       least(a.hi, b.hi) AS overlap_hi, 'overlap' AS problem
FROM salary_bands a JOIN salary_bands b ON a.band_id < b.band_id
WHERE greatest(a.lo, b.lo) <= least(a.hi, b.hi)
UNION ALL
SELECT band_id, CAST(NULL AS INTEGER), CAST(NULL AS BIGINT), CAST(NULL AS BIGINT), 'empty'
FROM salary_bands WHERE lo > hi
"""
