"""Streaming jobs over engagement and loan rows.

Each job reads its table as a file stream, keeps per-key state in the state store (RocksDB when
the session is built by :func:`talonario.session.build_session`), checkpoints progress below the
shared folder, and writes to an exactly-once sink. Late rows are never dropped: the states have
no watermark, since rows may be recorded up to 400 days after the date they count for, so state
grows with the number of keys, not with the number of rows.

Running a job again with the same ``root`` resumes from its checkpoint and processes only the
files that arrived since.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from talonario.functions import year_of, year_range
from talonario.operators.versions import latest_row
from talonario.plans import defaults
from talonario.plans.tiers import COMPANY_TIERS_SQL, GROUP, _tier_columns
from talonario.session import run_folder
from talonario.sources import read_table, stream_table
from talonario.streaming.sinks import KeyedSink


def _schema(ddl: str) -> StructType:
    parsed = _parse_datatype_string(ddl)
    assert isinstance(parsed, StructType)
    return parsed


def _run(query_builder, root: str) -> None:
    """Start a query with its checkpoint under ``root``, process what is there, and stop."""
    query = query_builder.option("checkpointLocation", f"{root}/checkpoint") \
        .trigger(availableNow=True).start()
    query.awaitTermination()


# -- engagement streams --------------------------------------------------------------------------

def engagement_dedup(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Write each engagement once to a Parquet sink, however late its repeats arrive."""
    out = f"{root}/engagements"
    _run(source.dropDuplicates(["engagement_id"]).writeStream.format("parquet")
         .option("path", out).outputMode("append"), root)
    return spark.read.schema(source.schema).parquet(out)


def _distinct_engagement_totals(spark: SparkSession, source: DataFrame, root: str,
                                keys: list, key_names: list[str], ddl: str) -> DataFrame:
    """Distinct engagements and their fees per key, as a complete-mode aggregate."""
    sink = KeyedSink(spark, f"{root}/result", _schema(ddl), key_names)
    totals = source.dropDuplicates(["engagement_id"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_engagements"), F.sum("fee").alias("total_fees"))
    _run(totals.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: sink.upsert(batch, batch_id)), root)
    return sink.read()


def company_year_counts(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Distinct engagements and fees per company and end year."""
    rows = source.where(F.col("end_date").isNotNull())
    return _distinct_engagement_totals(
        spark, rows, root, ["company_id", F.year("end_date").alias("year")],
        ["company_id", "year"],
        "company_id bigint, year int, n_engagements bigint, total_fees bigint")


def monthly_fees(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Distinct engagements and fees per professional and month of end."""
    rows = source.where(F.col("end_date").isNotNull() & F.col("professional_id").isNotNull())
    return _distinct_engagement_totals(
        spark, rows, root,
        ["professional_id", F.year("end_date").alias("year"), F.month("end_date").alias("month")],
        ["professional_id", "year", "month"],
        "professional_id bigint, year int, month int, n_engagements bigint, total_fees bigint")


def company_tiers_stream(spark: SparkSession, source: DataFrame, companies: DataFrame,
                         as_of: date | None, root: str) -> DataFrame:
    """Company tiers of last year, from per-company counts kept current by the stream.

    The stream keeps one count per company (non-null professionals, repeats included) and
    upserts the companies each batch changed; the tiers are computed from those counts and the
    static companies table whenever the result is read.
    """
    year = year_of(as_of)
    sink = KeyedSink(spark, f"{root}/counts", _schema("company_id bigint, n bigint"),
                     ["company_id"])
    counts = source.where(year_range(F.col("end_date"), year - 1)) \
        .groupBy("company_id").agg(F.count("professional_id").alias("n"))
    _run(counts.writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: sink.upsert(batch, batch_id)), root)
    groups = sink.read().join(companies.select("company_id", *GROUP), "company_id") \
        .groupBy(*GROUP).agg(F.sum("n").alias("_n"))
    return groups.select(*_tier_columns(F.col("_n"), F.lit(year)))


# -- loan streams --------------------------------------------------------------------------------

LOAN_COLUMNS = ["book_id", "student_id", "employee_id", "start_date", "due_date",
                "returned_date", "recorded_at"]


def _latest_loans(source: DataFrame) -> DataFrame:
    """Per loan, the version with the largest ``recorded_at`` seen so far (streaming state)."""
    latest = source.groupBy("loan_id").agg(latest_row(LOAN_COLUMNS, "recorded_at").alias("v"))
    return latest.select("loan_id", "v._row.*")


def late_fines_stream(spark: SparkSession, source: DataFrame, books: DataFrame, root: str,
                      daily_rate: Decimal = defaults.DAILY_FINE_RATE) -> DataFrame:
    """Fine per loan whose latest version is returned late; corrections replace earlier rows."""
    sink = KeyedSink(spark, f"{root}/fines", _schema(
        "loan_id bigint, student_id bigint, book_id bigint, days_late int, fine bigint"),
        ["loan_id"])
    prices = books.select("book_id", "price")

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = F.datediff("returned_date", "due_date")
        rows = batch.join(prices, "book_id", "left").select(
            "loan_id", "student_id", "book_id", days.alias("days_late"),
            F.round(F.col("price").cast("decimal(18,0)") * F.lit(daily_rate)
                    * days.cast("decimal(10,0)"), 0).cast("long").alias("fine"),
            (F.col("returned_date") > F.col("due_date")).alias("_late"))
        sink.upsert(rows, batch_id, keep=F.coalesce(F.col("_late"), F.lit(False)))

    _run(_latest_loans(source).writeStream.outputMode("update").foreachBatch(apply), root)
    return sink.read()


def books_on_loan_stream(spark: SparkSession, source: DataFrame, root: str) -> DataFrame:
    """Open loans and oldest due date per book, over each loan's latest version.

    The stream keeps each loan's latest version in a keyed sink; the per-book counts are an
    aggregate of that sink at read time.
    """
    sink = KeyedSink(spark, f"{root}/loans", _schema(
        "loan_id bigint, book_id bigint, due_date date, returned_date date"), ["loan_id"])
    _run(_latest_loans(source).writeStream.outputMode("update")
         .foreachBatch(lambda batch, batch_id: sink.upsert(batch, batch_id)), root)
    return sink.read().where(F.col("returned_date").isNull()).groupBy("book_id").agg(
        F.count(F.lit(1)).alias("open_loans"), F.min("due_date").alias("oldest_due_date"))


# -- jobs over a folder of tables ----------------------------------------------------------------

def run_stream_engagement_dedup(spark: SparkSession, folder: str, root: str | None = None):
    root = root or run_folder(spark, "stream_engagement_dedup")
    return engagement_dedup(spark, stream_table(spark, folder, "engagements"), root)


def run_stream_company_year_counts(spark: SparkSession, folder: str, root: str | None = None):
    root = root or run_folder(spark, "stream_company_year_counts")
    return company_year_counts(spark, stream_table(spark, folder, "engagements"), root)


def run_stream_monthly_fees(spark: SparkSession, folder: str, root: str | None = None):
    root = root or run_folder(spark, "stream_monthly_fees")
    return monthly_fees(spark, stream_table(spark, folder, "engagements"), root)


def run_stream_company_tiers(spark: SparkSession, folder: str, as_of: date = defaults.AS_OF,
                             root: str | None = None):
    root = root or run_folder(spark, "stream_company_tiers")
    return company_tiers_stream(spark, stream_table(spark, folder, "engagements"),
                                read_table(spark, folder, "companies"), as_of, root)


def run_stream_late_fines(spark: SparkSession, folder: str, root: str | None = None):
    root = root or run_folder(spark, "stream_late_fines")
    return late_fines_stream(spark, stream_table(spark, folder, "loans"),
                             read_table(spark, folder, "books"), root)


def run_stream_books_on_loan(spark: SparkSession, folder: str, root: str | None = None):
    root = root or run_folder(spark, "stream_books_on_loan")
    return books_on_loan_stream(spark, stream_table(spark, folder, "loans"), root)


# -- the same results in SQL, for checking against an independent engine -----------------------

STREAM_ENGAGEMENT_DEDUP_SQL = """SELECT * FROM engagements
QUALIFY row_number() OVER (PARTITION BY engagement_id ORDER BY recorded_at) = 1"""

STREAM_COMPANY_YEAR_COUNTS_SQL = f"""
SELECT company_id, CAST(year(end_date) AS INTEGER) AS year, count(*) AS n_engagements,
       CAST(sum(fee) AS BIGINT) AS total_fees
FROM ({STREAM_ENGAGEMENT_DEDUP_SQL}) WHERE end_date IS NOT NULL GROUP BY 1, 2
"""

STREAM_MONTHLY_FEES_SQL = f"""
SELECT professional_id, CAST(year(end_date) AS INTEGER) AS year,
       CAST(month(end_date) AS INTEGER) AS month, count(*) AS n_engagements,
       CAST(sum(fee) AS BIGINT) AS total_fees
FROM ({STREAM_ENGAGEMENT_DEDUP_SQL}) WHERE end_date IS NOT NULL AND professional_id IS NOT NULL
GROUP BY 1, 2, 3
"""

_LATEST_LOANS = """(SELECT * FROM loans QUALIFY row_number() OVER (PARTITION BY loan_id
    ORDER BY recorded_at DESC) = 1)"""

STREAM_LATE_FINES_SQL = f"""
SELECT l.loan_id, l.student_id, l.book_id, CAST(l.returned_date - l.due_date AS INTEGER) AS days_late,
       CAST(round(b.price * 0.03 * (l.returned_date - l.due_date)) AS BIGINT) AS fine
FROM {_LATEST_LOANS} l LEFT JOIN books b ON b.book_id = l.book_id
WHERE l.returned_date > l.due_date
"""

STREAM_BOOKS_ON_LOAN_SQL = f"""
SELECT book_id, count(*) AS open_loans, min(due_date) AS oldest_due_date
FROM {_LATEST_LOANS} WHERE returned_date IS NULL GROUP BY book_id
"""

STREAM_COMPANY_TIERS_SQL = COMPANY_TIERS_SQL
