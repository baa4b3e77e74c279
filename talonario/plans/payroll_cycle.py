"""The yearly payroll cycle: raise the salaries, pay everyone on the new ones, and go on next year.

Salaries and pay statements are two tables under one root with one log of commits. A year writes both
and publishes them in one commit, so that its raise and its statements take effect together or not at all.
"""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from talonario.plans import consulting, defaults, payroll
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sinks.tables import alias_target, save_alias
from talonario.sources import load, schema_of

SALARIES = "professionals"
COLUMNS = ["year", "professional_id", *payroll.STATEMENT_COLUMNS]


def payroll_schema() -> StructType:
    parsed = _parse_datatype_string(f"year int, professional_id bigint, {payroll.STATEMENT_DDL}")
    assert isinstance(parsed, StructType)
    return parsed


def start_cycle(spark: SparkSession, root: str, professionals: DataFrame, alias: str) -> None:
    """Store the salaries to start from under ``root``, and save ``alias`` for its payroll table.

    What an earlier program run left there stays as it is.
    """
    salaries = VersionedTable(spark, root, schema_of("professionals"))
    if not salaries.head()[0]:
        salaries.commit(0, {SALARIES: salaries.write_folder(professionals)})
    if not alias_target(spark, alias):
        save_alias(spark, alias, {"location": root})


def pay_year(spark: SparkSession, alias: str, engagements: DataFrame, code_lists: DataFrame,
             salary_bands: DataFrame, year: int) -> None:
    """Raise the stored salaries as of ``year`` and add that year's statements, in one commit.

    A year already paid stays as it is. A year before one already paid is refused, since its raise
    would build on later salaries.
    """
    root = alias_target(spark, alias)["location"]
    salaries = VersionedTable(spark, root, schema_of("professionals"))
    statements = VersionedTable(spark, root, payroll_schema())
    number, state = salaries.head()
    paid = [int(part) for part in state["parts"] if part != SALARIES]
    if year in paid:
        return
    if paid and year < max(paid):
        raise ValueError(f"{year} comes before {max(paid)}, which is already paid")
    raised = salaries.write_folder(consulting.salary_raise(
        salaries.read([SALARIES]), engagements, date(year, 12, 31), defaults.RAISE_MONTH,
        defaults.RAISE_THRESHOLD))
    current = spark.read.schema(salaries.schema).parquet(f"{root}/{raised}")
    rows = payroll.unsorted_statements(current, code_lists, salary_bands, keep=("professional_id",))
    added = statements.write_folder(rows.withColumn("year", F.lit(year)))
    salaries.commit(number, {SALARIES: raised, str(year): added})


def paid_statements(spark: SparkSession, alias: str) -> DataFrame:
    """The payroll table behind ``alias``: the statements of every year paid so far."""
    table = VersionedTable(spark, alias_target(spark, alias)["location"], payroll_schema())
    return table.read([part for part in table.parts() if part != SALARIES])


def run_yearly_payroll_cycle(spark: SparkSession, folder: str,
                             first_year: int = consulting.MULTI_YEAR_FIRST,
                             last_year: int = consulting.MULTI_YEAR_LAST,
                             root: str | None = None) -> DataFrame:
    """Run the cycle for each year in turn and return the payroll table.

    With ``root`` the cycle goes on from the salaries and payroll that earlier program runs left there.
    """
    root = (root or f"{run_folder(spark, 'yearly_payroll')}/cycle").rstrip("/")
    alias = f"yearly_payroll_{sha256(root.encode()).hexdigest()[:12]}"
    t = load(spark, folder, "professionals", "engagements", "code_lists", "salary_bands")
    start_cycle(spark, root, t["professionals"], alias)
    for year in range(first_year, last_year + 1):
        pay_year(spark, alias, t["engagements"], t["code_lists"], t["salary_bands"], year)
    return paid_statements(spark, alias)


def _cycle_sql() -> str:
    steps, years = [], []
    previous = "professionals"
    for y in range(consulting.MULTI_YEAR_FIRST, consulting.MULTI_YEAR_LAST + 1):
        steps.append(f"""raised_{y} AS (
    SELECT p.* REPLACE (CASE WHEN m.professional_id IS NULL THEN p.salary
               WHEN m.s < {defaults.RAISE_THRESHOLD} THEN CAST(round(p.salary * 1.10) AS BIGINT)
               ELSE CAST(round(p.salary * 1.15) AS BIGINT) END AS salary)
    FROM {previous} p LEFT JOIN (
        SELECT professional_id, sum(fee) AS s FROM engagements
        WHERE year(end_date) = {y - 1} AND month(end_date) = {defaults.RAISE_MONTH}
        GROUP BY professional_id) m ON m.professional_id = p.professional_id)""")
        previous = f"raised_{y}"
        statements = payroll.PAYROLL_STATEMENT_SQL.replace("FROM professionals p", f"FROM {previous} p")
        years.append(f"SELECT CAST({y} AS INTEGER) AS year, * FROM (" + statements.replace(
            "SELECT national_id,", "SELECT professional_id, national_id,") + ")")
    return "WITH " + ",\n".join(steps) + "\n" + "\nUNION ALL\n".join(years)


YEARLY_PAYROLL_CYCLE_SQL = _cycle_sql()
