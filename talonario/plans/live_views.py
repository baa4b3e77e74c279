"""Views that are published once and stay right while their tables grow and the year changes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talonario.plans import defaults
from talonario.plans.library import fine_rows_sql, late_return_fines_view_sql
from talonario.plans.tiers import company_tiers_view_sql, tiers_sql
from talonario.session import run_folder
from talonario.sinks.tables import publish_view
from talonario.sources import read_table, schema_of

DAY = "talonario_reading_day"  # session variable with the day on which the views are read
READ_DAYS = (date(2022, 3, 1), date(2023, 6, 15), date(2024, 6, 15), date(2025, 1, 10))
VIEWS = {"late_return_fines": "final_fine", "company_tiers": "vat_refund"}


def publish_live_views(spark: SparkSession, folder: str, loans: str, engagements: str) -> dict[str, str]:
    """Publish both views over the stored ``loans`` and ``engagements``; return their names by report.

    They take their year from the session variable ``DAY``, which is today until it is set.
    """
    spark.sql(f"DECLARE OR REPLACE VARIABLE {DAY} DATE DEFAULT current_date()")
    queries = {
        "late_return_fines": late_return_fines_view_sql(folder, None, defaults.DAILY_FINE_RATE, DAY,
                                                        loans),
        "company_tiers": company_tiers_view_sql(folder, None, DAY, engagements)}
    names = {report: f"live_{report}" for report in queries}
    for report, sql in queries.items():
        publish_view(spark, sql, names[report])
    return names


def run_live_view_readings(spark: SparkSession, folder: str,
                           read_days: Sequence[date] = READ_DAYS) -> DataFrame:
    """Rows and amounts that both views show on each of ``read_days``, which must increase.

    The stored tables start empty. Before each reading they take in what was recorded since the one before.
    """
    root = run_folder(spark, "live_views")
    stored = {name: f"{root}/{name}" for name in ("loans", "engagements")}
    for name, path in stored.items():
        spark.createDataFrame([], schema_of(name)).write.parquet(path)
    views = publish_live_views(spark, folder, **stored)
    readings, last = [], None
    for day in read_days:
        for name, path in stored.items():
            rows = read_table(spark, folder, name).where(
                F.col("recorded_at") < F.lit(day).cast("timestamp_ntz"))
            if last:
                rows = rows.where(F.col("recorded_at") >= F.lit(last).cast("timestamp_ntz"))
            rows.write.mode("append").parquet(path)
        spark.sql(f"SET VARIABLE {DAY} = DATE '{day}'")
        for report, view in views.items():
            n, total = spark.table(view).agg(F.count("*"), F.sum(VIEWS[report])).first()
            readings.append((day, report, n, total))
        last = day
    return spark.createDataFrame(readings,
                                 "read_day date, view_name string, n_rows bigint, total_amount bigint")


# -- the same readings in SQL, for checking against an independent engine ------------------------

def _readings_sql() -> str:
    parts = []
    for day in READ_DAYS:
        y = day.year
        tiers = tiers_sql(f"e.end_date >= DATE '{y - 1}-01-01' AND e.end_date < DATE '{y}-01-01'", str(y), "")
        parts.append(f"""SELECT DATE '{day}' AS read_day, 'late_return_fines' AS view_name, count(*) AS n_rows,
       CAST(sum(round(f - f * pct / 100)) AS BIGINT) AS total_amount
FROM (WITH loans AS (SELECT * FROM loans WHERE recorded_at < DATE '{day}')
      SELECT * FROM ({fine_rows_sql(y - 2)}))""")
        parts.append(f"""SELECT DATE '{day}', 'company_tiers', count(*), CAST(sum(vat_refund) AS BIGINT)
FROM (WITH engagements AS (SELECT * FROM engagements WHERE recorded_at < DATE '{day}')
      SELECT * FROM ({tiers}))""")
    return "\nUNION ALL\n".join(parts)


LIVE_VIEW_READINGS_SQL = _readings_sql()
