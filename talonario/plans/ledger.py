"""The ledger of late-return fines: what each recorded version of a loan changes for its student."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

from talonario.plans import defaults
from talonario.session import run_folder
from talonario.sinks import VersionedTable
from talonario.sources import read_table

MARK = "posted_up_to"


def ledger_schema() -> StructType:
    parsed = _parse_datatype_string("loan_id bigint, recorded_at timestamp_ntz, student_id bigint, amount bigint")
    assert isinstance(parsed, StructType)
    return parsed


def postings(versions: DataFrame, books: DataFrame, owed: DataFrame, daily_rate: Decimal) -> DataFrame:
    """What each loan version adds to or takes from what a student owes for the loan.

    ``owed`` holds ``loan_id, student_id, fine`` from before these versions. A version that names another
    student refunds the one before and charges the new one. Changes of 0 are left out; repeated rows
    count once.
    """
    days = F.datediff("returned_date", "due_date")
    fine = F.when(days > 0, F.round(F.col("price").cast("decimal(18,0)") * F.lit(daily_rate)
                                    * days.cast("decimal(10,0)"), 0).cast("long"))
    rows = versions.select("loan_id", "recorded_at", "student_id", "book_id", "due_date", "returned_date") \
        .distinct().join(books.select("book_id", "price"), "book_id", "left") \
        .select("loan_id", "recorded_at", "student_id", F.coalesce(fine, F.lit(0)).alias("fine"))
    before = owed.select("loan_id", F.lit(None).cast("timestamp_ntz").alias("recorded_at"), "student_id", "fine")
    order = Window.partitionBy("loan_id").orderBy(F.col("recorded_at").asc_nulls_first())
    steps = rows.unionByName(before) \
        .withColumn("last_student", F.lag("student_id").over(order)) \
        .withColumn("last_fine", F.coalesce(F.lag("fine").over(order), F.lit(0))) \
        .where("recorded_at is not null")
    changes = F.when(F.col("student_id").eqNullSafe(F.col("last_student")), F.array(
        F.struct("student_id", (F.col("fine") - F.col("last_fine")).alias("amount")))).otherwise(F.array(
            F.struct(F.col("last_student").alias("student_id"), (-F.col("last_fine")).alias("amount")),
            F.struct("student_id", F.col("fine").alias("amount"))))
    return steps.select("loan_id", "recorded_at", F.explode(changes).alias("c")) \
        .select("loan_id", "recorded_at", "c.*").where("amount != 0")


def post_fines(ledger: VersionedTable, loans: DataFrame, books: DataFrame, daily_rate: Decimal) -> None:
    """Post the loan versions recorded since the last run, in one commit with the new mark.

    Earlier postings stay as they are. A run that stops before its commit leaves no trace, and one without
    new versions posts nothing.
    """
    number, state = ledger.head()
    mark = state["meta"].get(MARK)
    fresh = loans.where(F.col("recorded_at") > F.lit(mark).cast("timestamp_ntz")) if mark else loans
    newest = fresh.agg(F.max("recorded_at")).first()[0]
    if newest is None:
        return
    fresh = fresh.where(F.col("recorded_at") <= F.lit(newest.isoformat()).cast("timestamp_ntz"))
    owed = ledger.read().join(fresh.select("loan_id"), "loan_id", "left_semi") \
        .groupBy("loan_id", "student_id").agg(F.sum("amount").alias("fine")).where("fine != 0")
    folder = ledger.write_folder(postings(fresh, books, owed, daily_rate))
    ledger.commit(number, {folder: folder}, {MARK: newest.isoformat()})


def run_late_fine_ledger(spark: SparkSession, folder: str, daily_rate: Decimal = defaults.DAILY_FINE_RATE,
                         root: str | None = None) -> DataFrame:
    """Bring the ledger under ``root``, or a new one, up to date with the loans and return it."""
    ledger = VersionedTable(spark, root or f"{run_folder(spark, 'late_fine_ledger')}/ledger", ledger_schema())
    post_fines(ledger, read_table(spark, folder, "loans"), read_table(spark, folder, "books"), daily_rate)
    return ledger.read()


# -- the same ledger in SQL, for checking against an independent engine --------------------------

LATE_FINE_LEDGER_SQL = """
WITH v AS (
    SELECT loan_id, recorded_at, student_id,
           CASE WHEN returned_date > due_date
                THEN CAST(coalesce(round(price * 0.03 * (returned_date - due_date)), 0) AS BIGINT) ELSE 0 END AS fine
    FROM (SELECT DISTINCT * FROM loans) LEFT JOIN books USING (book_id)
), s AS (
    SELECT *, lag(student_id) OVER w AS last_student, coalesce(lag(fine) OVER w, 0) AS last_fine
    FROM v WINDOW w AS (PARTITION BY loan_id ORDER BY recorded_at)
), c AS (
    SELECT loan_id, recorded_at, student_id, fine AS amount FROM s
    UNION ALL SELECT loan_id, recorded_at, last_student, -last_fine FROM s WHERE last_student IS NOT NULL
)
SELECT loan_id, recorded_at, student_id, CAST(sum(amount) AS BIGINT) AS amount
FROM c GROUP BY ALL HAVING sum(amount) <> 0
"""
