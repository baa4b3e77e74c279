"""File layouts of the large tables, chosen for the filters and joins the reports run.

* engagements partitioned by year of end date: one-year reports read one folder.
* loans range-clustered on due and return dates: date filters skip files by their min/max.
* engagements bucketed by company and loans by student: joins with a table bucketed the same
  way read bucket pairs in one task, with no exchange of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talonario.session import run_folder
from talonario.sinks.tables import save_bucketed, write_partitioned_by_year, write_range_clustered
from talonario.sources import read_table

N_BUCKETS = 16


def _table_name(path: str, stem: str) -> str:
    return f"{stem}_{path.rsplit('-', 1)[-1]}"


def run_engagements_by_end_year_layout(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'engagements_by_end_year')}/engagements"
    return write_partitioned_by_year(read_table(spark, folder, "engagements"), "end_date",
                                     "end_year", path)


def run_loans_date_sorted_layout(spark: SparkSession, folder: str) -> DataFrame:
    path = f"{run_folder(spark, 'loans_date_sorted')}/loans"
    return write_range_clustered(read_table(spark, folder, "loans"),
                                 ["due_date", "returned_date"], path)


def run_engagements_bucketed_by_company(spark: SparkSession, folder: str,
                                        n_buckets: int = N_BUCKETS) -> DataFrame:
    path = f"{run_folder(spark, 'engagements_bucketed')}/engagements"
    return save_bucketed(read_table(spark, folder, "engagements"), "company_id", n_buckets,
                         _table_name(path.rsplit("/", 1)[0], "engagements_by_company"), path)


def run_loans_bucketed_by_student(spark: SparkSession, folder: str,
                                  n_buckets: int = N_BUCKETS) -> DataFrame:
    path = f"{run_folder(spark, 'loans_bucketed')}/loans"
    return save_bucketed(read_table(spark, folder, "loans"), "student_id", n_buckets,
                         _table_name(path.rsplit("/", 1)[0], "loans_by_student"), path)


ENGAGEMENTS_BY_END_YEAR_LAYOUT_SQL = """
SELECT *, CAST(year(end_date) AS INTEGER) AS end_year FROM engagements
"""
LOANS_DATE_SORTED_LAYOUT_SQL = "SELECT * FROM loans"
ENGAGEMENTS_BUCKETED_BY_COMPANY_SQL = "SELECT * FROM engagements"
LOANS_BUCKETED_BY_STUDENT_SQL = "SELECT * FROM loans"
